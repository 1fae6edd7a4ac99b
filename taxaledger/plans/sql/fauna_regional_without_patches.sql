WITH cells AS (
    SELECT region, cd_ref,
        CASE
            WHEN lb_type_statut = 'Protection régionale' THEN 'pr'
            WHEN lb_type_statut = 'Liste rouge régionale' AND classe <> 'Aves' THEN 'lrr'
            WHEN lb_type_statut = 'Liste rouge régionale' AND classe = 'Aves' THEN 'lrr_n'
        END AS cell,
        string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord) AS codes,
        string_agg(nullif(rq_statut, ''), ', ' ORDER BY ord) AS remarks,
        string_agg(nullif(rq_statut, ''), ' , ' ORDER BY ord) AS spaced_remarks
    FROM {{local_statuses}}
    WHERE regne = 'Animalia'
    GROUP BY ALL
)
SELECT region, cd_ref, nullif(max(COLUMNS(* EXCLUDE (region, cd_ref))), '') AS "\0"
FROM (
    SELECT region, cd_ref, codes AS pr, spaced_remarks AS pr_det FROM cells WHERE cell = 'pr'
    UNION ALL BY NAME
    SELECT region, cd_ref, codes AS lrr, remarks AS lrr_det FROM cells WHERE cell = 'lrr'
    UNION ALL BY NAME
    SELECT region, cd_ref, codes AS lrr_n, remarks AS lrr_n_det,
        '' AS lrr_h, '' AS lrr_h_det, '' AS lrr_p, '' AS lrr_p_det
    FROM cells WHERE cell = 'lrr_n'
    UNION ALL BY NAME
    SELECT region, cd_ref, znieff, znieff_det FROM {{indicator_cells}} WHERE regne = 'Animalia'
)
GROUP BY region, cd_ref
