WITH taxa AS (
    SELECT 'Animalia' AS regne, * FROM {{fauna_national_list}}
    UNION ALL BY NAME
    SELECT 'Plantae' AS regne, * FROM {{flora_national_list}}
),
local_rows AS (
    SELECT 'Animalia' AS regne, * FROM {{fauna_regional_merged_patches}}
    UNION ALL BY NAME
    SELECT 'Plantae' AS regne, * FROM {{flora_regional_statuses}}
)
SELECT region, cd_ref, regne, groupe, lb_nom, nom_vern, pn, lrn, lrn_n, lrn_h, lrn_p, dh, "do",
    pr, pd, lrr, lrr_n, lrr_h, lrr_p, znieff
FROM taxa CROSS JOIN {{current_regions}} r LEFT JOIN local_rows USING (region, cd_ref, regne)
WHERE coalesce(pn, lrn, lrn_n, lrn_h, lrn_p, dh, "do", pr, pd, lrr, lrr_n, lrr_h, lrr_p, znieff)
    IS NOT NULL
