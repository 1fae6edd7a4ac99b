SELECT region,
    CASE WHEN current_region = 'Auvergne-Rhône-Alpes' THEN 'lrr_aura' END AS vertebrate_patch,
    CASE
        WHEN region = 'Provence-Alpes-Côte-d''Azur' THEN 'lrr_paca_birds'
        WHEN current_region = 'Auvergne-Rhône-Alpes' THEN 'lrr_aura_birds'
    END AS bird_patch
FROM {{current_regions}}
