SELECT region, cd_ref, season,
    string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord) AS codes,
    string_agg(nullif(rq_statut, ''), ', ' ORDER BY ord) AS remarks
FROM {{unpatched_red_list}}
GROUP BY ALL
