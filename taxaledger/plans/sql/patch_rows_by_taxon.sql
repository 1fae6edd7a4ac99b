SELECT * EXCLUDE cd_nom FROM {{resolved_patches}}
