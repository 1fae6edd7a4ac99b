SELECT region, cd_ref, patch, lrr_n, lrr_n_det, lrr_h, lrr_h_det, lrr_p, lrr_p_det
FROM {{resolved_patches}} p JOIN {{patched_regions}} r ON patch = bird_patch
