WITH new_table AS {{fauna_regional_statuses}},
old_table AS (
    WITH taxref AS (SELECT * FROM taxref_prev),
    bdc AS (SELECT * FROM bdc_prev),
    lrr_aura AS (SELECT * FROM lrr_aura_prev),
    lrr_aura_birds AS (SELECT * FROM lrr_aura_birds_prev),
    lrr_paca_birds AS (SELECT * FROM lrr_paca_birds_prev)
    SELECT * FROM {{fauna_regional_statuses}}
),
cells AS (
    SELECT region, cd_ref, column_name,
        list_sort(list_distinct(list(if(is_new, NULL, value)))) AS old_values,
        list_sort(list_distinct(list(if(is_new, value, NULL)))) AS new_values
    FROM (SELECT false AS is_new, * FROM old_table UNION ALL SELECT true, * FROM new_table)
    UNPIVOT (value FOR column_name IN (COLUMNS('^(pr|lrr|znieff).*')))
    GROUP BY ALL
)
SELECT region, cd_ref, column_name,
    CASE WHEN old_values = [] THEN 'added' WHEN new_values = [] THEN 'removed' ELSE 'changed' END
        AS change,
    old_values, new_values
FROM cells
WHERE old_values <> new_values
