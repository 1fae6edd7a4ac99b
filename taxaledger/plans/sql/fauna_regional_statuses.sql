WITH red_list AS {{unpatched_red_list_cells}},
protection AS (
    SELECT region, cd_ref,
        string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord) AS pr,
        string_agg(nullif(rq_statut, ''), ' , ' ORDER BY ord) AS pr_det
    FROM {{local_statuses}}
    WHERE regne = 'Animalia' AND lb_type_statut = 'Protection régionale'
    GROUP BY ALL
),
yearly AS (
    SELECT * FROM {{routed_vertebrate_rows}}
    UNION ALL
    SELECT region, cd_ref, codes, remarks FROM red_list WHERE season = 'all'
),
birds AS (
    SELECT * FROM {{routed_bird_rows}}
    UNION ALL BY NAME
    SELECT region, cd_ref, codes AS lrr_n, remarks AS lrr_n_det FROM red_list WHERE season = 'N'
),
indicators AS (SELECT * FROM {{indicator_cells}} WHERE regne = 'Animalia'),
taxa AS (
    SELECT region, cd_ref FROM protection UNION SELECT region, cd_ref FROM yearly
    UNION SELECT region, cd_ref FROM birds UNION SELECT region, cd_ref FROM indicators
)
SELECT t.region, t.cd_ref, nullif(COLUMNS('^(pr|lrr|znieff).*'), '') AS "\0"
FROM taxa t
LEFT JOIN protection p ON p.region = t.region AND p.cd_ref IS NOT DISTINCT FROM t.cd_ref
LEFT JOIN yearly y ON y.region = t.region AND y.cd_ref IS NOT DISTINCT FROM t.cd_ref
LEFT JOIN birds b ON b.region = t.region AND b.cd_ref IS NOT DISTINCT FROM t.cd_ref
LEFT JOIN indicators i ON i.region = t.region AND i.cd_ref IS NOT DISTINCT FROM t.cd_ref
