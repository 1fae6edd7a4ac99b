WITH lrr_paca_birds AS (
    SELECT file_name, line_no, file_kind AS patch, text['cd_nom'] AS cd_nom,
        text['lrr'] AS lrr, text['lrr_det'] AS lrr_det,
        text['lrr_n'] AS lrr_n, text['lrr_n_det'] AS lrr_n_det,
        text['lrr_h'] AS lrr_h, text['lrr_h_det'] AS lrr_h_det,
        text['lrr_p'] AS lrr_p, text['lrr_p_det'] AS lrr_p_det
    FROM {{delivered_records}}
    WHERE file_kind IN ('lrr_aura', 'lrr_aura_birds', 'lrr_paca_birds')
)
-- The ids of all three delivered patches are read like those of the PACA table.
SELECT * EXCLUDE (name_id) REPLACE (name_id AS cd_nom) FROM {{numbered_paca_birds}}
