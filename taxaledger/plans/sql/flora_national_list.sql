SELECT cd_ref, nullif(COLUMNS(* EXCLUDE cd_ref), '') AS "\0"
FROM (
    SELECT t.*, pn, pn_det, lrn, lrn_det, dh, dh_det
    FROM {{listed_plants}} t
    LEFT JOIN {{national_columns}} s ON s.cd_ref = t.cd_ref AND regne = 'Plantae'
)
