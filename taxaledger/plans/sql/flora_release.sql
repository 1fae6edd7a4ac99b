WITH taxref AS {{ingest_taxonomy}},
bdc AS {{ingest_status_register}},
dep AS {{ingest_territories}},
layers AS (
    SELECT 'Liste' AS layer, cd_ref, [*COLUMNS(* EXCLUDE cd_ref)] AS texts, 0 AS before_id
    FROM {{flora_national_list}}
    UNION ALL
    SELECT 'Region', cd_ref, [*COLUMNS(* EXCLUDE cd_ref)], 1 FROM {{flora_regional_statuses}}
)
SELECT * FROM {{layer_records}}
