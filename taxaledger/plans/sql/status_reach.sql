SELECT ord, CASE
    WHEN lb_adm_tr IN ('France', 'France métropolitaine') THEN 'mainland'
    WHEN lb_adm_tr IS NOT NULL THEN 'other'
END AS reach
FROM bdc
