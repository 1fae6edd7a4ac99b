SELECT * FROM bdc
WHERE regne = 'Animalia' AND lb_adm_tr IN ('France', 'France métropolitaine')
    AND (lb_type_statut IN ('Protection nationale', 'Directive Habitat', 'Directive Oiseaux')
        OR lb_type_statut = 'Liste rouge nationale' AND classe <> 'Aves')
