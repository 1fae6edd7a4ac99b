SELECT * FROM bdc
WHERE lb_type_statut = 'Protection nationale'
    AND lb_adm_tr IN ('France', 'France métropolitaine') AND cd_ref IS NOT NULL
