WITH layers AS (
    SELECT 'fauna' AS dataset, 'Liste' AS layer, cd_ref, COLUMNS('^(pn|lrn|dh|do)(_det)?$')
    FROM {{fauna_national_list}}
    UNION ALL BY NAME
    SELECT 'flora' AS dataset, 'Liste' AS layer, cd_ref, COLUMNS('^(pn|lrn|dh)(_det)?$')
    FROM {{flora_national_list}}
    UNION ALL BY NAME
    SELECT 'fauna' AS dataset, 'Region' AS layer, * FROM {{fauna_regional_without_patches}}
    UNION ALL BY NAME
    SELECT 'flora' AS dataset, 'Region' AS layer, * FROM {{flora_regional_statuses}}
)
SELECT dataset, layer, region, cd_ref, column_name, part_no,
    substring(cell, part_no * 1000 - 999, 1000) AS part_text
FROM (
    SELECT *, unnest(range(1, (length(cell) + 999) // 1000 + 1)) AS part_no
    FROM layers
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, layer, region, cd_ref))))
)
