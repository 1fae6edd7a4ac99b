WITH sides AS (
    SELECT region, cd_ref, true AS in_patch, lrr AS code FROM {{routed_vertebrate_rows}}
    UNION
    SELECT region, cd_ref, false, code_statut
    FROM {{local_statuses}}
    WHERE current_region = 'Auvergne-Rhône-Alpes' AND regne = 'Animalia'
        AND lb_type_statut = 'Liste rouge régionale'
        AND (classe IN ('Mammalia', 'Amphibia') OR group2_inpn = 'Reptiles')
),
joined AS (
    SELECT region, cd_ref, in_patch,
        coalesce(string_agg(nullif(code, ''), ', ' ORDER BY code), '') AS codes
    FROM sides
    GROUP BY ALL
)
SELECT region, cd_ref,
    max(codes) FILTER (NOT in_patch) AS lrr_register,
    max(codes) FILTER (in_patch) AS lrr_patch,
    CASE
        WHEN bool_and(in_patch) THEN 'patch_only'
        WHEN NOT bool_or(in_patch) THEN 'register_only'
        WHEN min(codes) = max(codes) THEN 'same'
        ELSE 'differs'
    END AS verdict
FROM joined
GROUP BY region, cd_ref
