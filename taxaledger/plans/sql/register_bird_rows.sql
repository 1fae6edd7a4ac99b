SELECT region, cd_ref, codes AS lrr_n, '' AS lrr_h, '' AS lrr_p
FROM {{unpatched_red_list_cells}}
WHERE season = 'N'
