SELECT * EXCLUDE patch, patch
FROM (
    SELECT *, 'lrr_aura' AS patch FROM lrr_aura
    UNION ALL BY NAME
    SELECT *, 'lrr_aura_birds' AS patch FROM lrr_aura_birds
    UNION ALL BY NAME
    SELECT * EXCLUDE (cd_nom, name_id), name_id AS cd_nom, 'lrr_paca_birds' AS patch
    FROM {{numbered_paca_birds}}
)
