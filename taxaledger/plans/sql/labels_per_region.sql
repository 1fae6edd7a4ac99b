SELECT region, cd_ref,
    string_agg(label, ', ' ORDER BY lb_adm_tr) AS pd,
    string_agg(remarks, ', ' ORDER BY lb_adm_tr) AS pd_det
FROM {{labels_per_department}}
GROUP BY ALL
