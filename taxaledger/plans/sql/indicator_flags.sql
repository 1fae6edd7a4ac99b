SELECT DISTINCT region, cd_ref, 'Oui' AS znieff FROM {{indicator_rows}}
