SELECT ord, coalesce(lb_adm_tr, 'NA') || ' : ' || coalesce(code_statut, 'NA') AS label FROM bdc
