WITH new_table AS {{flora_regional_statuses}},
old_table AS (WITH bdc AS (SELECT * FROM bdc_prev) SELECT * FROM {{flora_regional_statuses}})
SELECT region, cd_ref, column_name,
    max(value) FILTER (NOT is_new) AS old_value,
    max(value) FILTER (is_new) AS new_value
FROM (SELECT false AS is_new, * FROM old_table UNION ALL SELECT true, * FROM new_table)
UNPIVOT (value FOR column_name IN (pr, pr_det, lrr, lrr_det, pd, pd_det, znieff, znieff_det))
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
