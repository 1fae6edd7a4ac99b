SELECT anc_reg AS region, cd_ref, lb_adm_tr,
    lb_adm_tr || ' : ' || string_agg(coalesce(code_statut, 'NA'), ' , ' ORDER BY bdc.ord) AS label,
    string_agg(nullif(rq_statut, ''), ', ' ORDER BY bdc.ord) AS remarks,
    count(*) AS status_rows
FROM bdc JOIN dep d ON lb_adm_tr = d.dep
WHERE lb_type_statut = 'Protection départementale' AND anc_reg IS NOT NULL
GROUP BY anc_reg, cd_ref, lb_adm_tr
