SELECT * FROM bdc
WHERE regne = 'Plantae'
    AND lb_type_statut IN ('Protection nationale', 'Liste rouge nationale', 'Directive Habitat')
