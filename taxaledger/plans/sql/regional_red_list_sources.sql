SELECT * FROM (
    SELECT region, cd_ref, season, code_statut AS code, 'bdc' AS origin FROM {{unpatched_red_list}}
    UNION ALL
    SELECT region, cd_ref, 'all', lrr, 'lrr_aura' FROM {{routed_vertebrate_rows}}
    UNION ALL
    SELECT region, cd_ref, unnest(['N', 'H', 'P']), unnest([lrr_n, lrr_h, lrr_p]), patch
    FROM {{routed_bird_rows}}
)
WHERE code <> ''
