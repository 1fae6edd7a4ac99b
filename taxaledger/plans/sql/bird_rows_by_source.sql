SELECT * RENAME (patch AS source) FROM {{routed_bird_rows}}
UNION ALL BY NAME
SELECT region, cd_ref, 'register' AS source, codes AS lrr_n, remarks AS lrr_n_det
FROM {{unpatched_red_list_cells}}
WHERE season = 'N'
