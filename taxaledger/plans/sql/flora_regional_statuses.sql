WITH plants AS (SELECT * FROM bdc WHERE regne = 'Plantae'),
listed AS (
    SELECT region, cd_ref, lb_type_statut,
        string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord) AS codes,
        string_agg(nullif(rq_statut, ''), ', ' ORDER BY ord) AS remarks
    FROM {{local_statuses}}
    WHERE regne = 'Plantae'
    GROUP BY ALL
)
SELECT region, cd_ref, nullif(max(COLUMNS(* EXCLUDE (region, cd_ref))), '') AS "\0"
FROM (
    SELECT region, cd_ref, codes AS pr, remarks AS pr_det
    FROM listed WHERE lb_type_statut = 'Protection régionale'
    UNION ALL BY NAME
    SELECT region, cd_ref, codes AS lrr, remarks AS lrr_det
    FROM listed WHERE lb_type_statut = 'Liste rouge régionale'
    UNION ALL BY NAME
    (WITH bdc AS (SELECT * FROM plants) SELECT * FROM {{labels_per_region}})
    UNION ALL BY NAME
    SELECT region, cd_ref, znieff, znieff_det FROM {{indicator_cells}} WHERE regne = 'Plantae'
)
GROUP BY region, cd_ref
