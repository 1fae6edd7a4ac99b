SELECT region, cd_ref, codes AS lrr FROM {{unpatched_red_list_cells}} WHERE season = 'all'
UNION ALL
SELECT region, cd_ref, lrr FROM {{routed_vertebrate_rows}}
