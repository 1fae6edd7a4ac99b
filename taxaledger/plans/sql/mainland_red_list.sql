SELECT *, code_statut IN ('VU', 'EN', 'CR') AS is_threatened FROM bdc
WHERE lb_type_statut = 'Liste rouge nationale'
    AND lb_adm_tr IN ('France', 'France métropolitaine') AND cd_ref IS NOT NULL
