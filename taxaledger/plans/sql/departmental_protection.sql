SELECT lb_adm_tr, anc_reg, reg, cd_ref,
    coalesce(lb_adm_tr, 'NA') || ' : '
        || string_agg(coalesce(code_statut, 'NA'), ' , ' ORDER BY bdc.ord) AS label,
    string_agg(nullif(rq_statut, ''), ', ' ORDER BY bdc.ord) AS remarks,
    count(*) AS status_rows
FROM bdc LEFT JOIN dep d ON lb_adm_tr = d.dep
WHERE regne = 'Plantae' AND lb_type_statut = 'Protection départementale'
GROUP BY lb_adm_tr, anc_reg, reg, cd_ref
