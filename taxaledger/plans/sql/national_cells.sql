SELECT regne, cd_ref, lb_type_statut,
    string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord)
        FILTER (is_first OR lb_type_statut NOT LIKE 'Directive %') AS codes,
    string_agg(nullif(rq_statut, ''), ', ' ORDER BY ord) AS remarks,
    count(*) AS status_rows
FROM (
    SELECT *,
        ord = min(ord) OVER (PARTITION BY regne, cd_ref, lb_type_statut, code_statut) AS is_first
    FROM ({{fauna_national_statuses}} UNION ALL {{flora_national_statuses}})
)
WHERE cd_ref IS NOT NULL
GROUP BY ALL
