WITH records AS (
    SELECT 'Liste' AS layer, cd_ref, list_value(*COLUMNS(* EXCLUDE cd_ref)) AS cells
    FROM {{flora_national_list}}
    UNION ALL
    SELECT 'Region', cd_ref, list_value(*COLUMNS(* EXCLUDE cd_ref))
    FROM {{flora_regional_statuses}}
)
SELECT layer, form, count(cells) AS row_count, count(DISTINCT cd_ref) AS taxa,
    coalesce(sum(list_count(cells)), 0)::BIGINT AS filled_cells,
    coalesce(sum(strlen(array_to_string(cells, ''))), 0)::BIGINT AS text_bytes
FROM (VALUES ('Liste'), ('Region')) AS layers(layer)
LEFT JOIN records USING (layer)
CROSS JOIN (VALUES ('table'), ('csv')) AS forms(form)
GROUP BY ALL
