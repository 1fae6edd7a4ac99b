WITH taxref AS (
    SELECT * FROM {{ingest_taxonomy}}
    WHERE cd_nom IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cd_nom ORDER BY file_name, line_no) = 1
),
dep AS {{ingest_territories}},
lrn_birds AS {{ingest_seasonal_bird_lists}},
patches AS {{ingest_regional_patches}},
repaired_rows AS (
    WITH bdc AS {{ingest_status_register}} SELECT * EXCLUDE repaired FROM {{repair_register}}
),
cleaned_rows AS (
    WITH bdc AS (FROM repaired_rows) SELECT * EXCLUDE copies FROM {{deduplicate_register}}
)
SELECT dataset, layer, region, cd_ref, array_to_string(
    cells[1:before_id] || [coalesce(cd_ref::VARCHAR, 'NA')] || cells[before_id + 1:], ';'
) AS record_text
FROM (
    WITH bdc AS (FROM cleaned_rows),
    lrr_aura AS (SELECT * EXCLUDE patch FROM patches WHERE patch = 'lrr_aura'),
    lrr_aura_birds AS (SELECT * EXCLUDE patch FROM patches WHERE patch = 'lrr_aura_birds'),
    lrr_paca_birds AS (SELECT * EXCLUDE patch FROM patches WHERE patch = 'lrr_paca_birds'),
    layers(dataset, layer, region, cd_ref, texts, before_id) AS (
        SELECT 'fauna', 'Region', region, cd_ref, [*COLUMNS(* EXCLUDE cd_ref)], 1
        FROM {{fauna_regional_merged_patches}}
        UNION ALL
        SELECT 'flora', 'Region', region, cd_ref, [*COLUMNS(* EXCLUDE cd_ref)], 1
        FROM {{flora_regional_statuses}}
        UNION ALL
        SELECT 'fauna', 'Liste', NULL, cd_ref, [*COLUMNS(* EXCLUDE cd_ref)], 1
        FROM {{fauna_national_list}}
        UNION ALL
        SELECT 'flora', 'Liste', NULL, cd_ref, [*COLUMNS(* EXCLUDE cd_ref)], 0
        FROM {{flora_national_list}}
    )
    SELECT *, [coalesce('"' || replace(t, '"', '""') || '"', 'NA') FOR t IN texts] AS cells
    FROM layers
)
