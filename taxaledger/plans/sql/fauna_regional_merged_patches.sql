WITH resolved AS (SELECT * FROM {{resolved_patches}} WHERE cd_ref IS NOT NULL)
SELECT region, cd_ref,
    nullif(array_to_string(list_sort(list_distinct(list(COLUMNS('^(pr|lrr|znieff).*')))), ', '), '')
        AS "\0"
FROM (
    WITH lrr_aura AS (SELECT COLUMNS('cd_nom|lrr') FROM resolved WHERE patch = 'lrr_aura'),
    lrr_aura_birds AS (SELECT COLUMNS('cd_nom|lrr') FROM resolved WHERE patch = 'lrr_aura_birds'),
    lrr_paca_birds AS (SELECT COLUMNS('cd_nom|lrr') FROM resolved WHERE patch = 'lrr_paca_birds')
    SELECT * FROM {{fauna_regional_statuses}}
)
GROUP BY region, cd_ref
