SELECT region, cd_ref, lrr, lrr_det
FROM {{resolved_patches}} p JOIN {{patched_regions}} r ON patch = vertebrate_patch
