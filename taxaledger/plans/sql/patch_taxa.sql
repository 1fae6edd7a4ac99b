SELECT patch, cd_nom, cd_ref FROM {{resolved_patches}}
