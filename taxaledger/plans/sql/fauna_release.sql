WITH taxref AS {{ingest_taxonomy}},
bdc AS {{ingest_status_register}},
dep AS {{ingest_territories}},
lrn_birds AS {{ingest_seasonal_bird_lists}},
patches AS {{ingest_regional_patches}}
SELECT * FROM (
    WITH lrr_aura AS (SELECT * EXCLUDE patch FROM patches WHERE patch = 'lrr_aura'),
    lrr_aura_birds AS (SELECT * EXCLUDE patch FROM patches WHERE patch = 'lrr_aura_birds'),
    lrr_paca_birds AS (SELECT * EXCLUDE patch FROM patches WHERE patch = 'lrr_paca_birds'),
    layers AS (
        SELECT 'Liste' AS layer, cd_ref, [*COLUMNS(* EXCLUDE cd_ref)] AS texts, 1 AS before_id
        FROM {{fauna_national_list}}
        UNION ALL
        SELECT 'Region', cd_ref, [*COLUMNS(* EXCLUDE cd_ref)], 1 FROM {{fauna_regional_statuses}}
    )
    SELECT * FROM {{layer_records}}
)
