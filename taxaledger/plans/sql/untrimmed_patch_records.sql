SELECT * FROM {{ingest_regional_patches}} WHERE patch = 'lrr_paca_birds'
