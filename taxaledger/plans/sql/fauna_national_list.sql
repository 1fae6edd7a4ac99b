WITH seasons AS (
    SELECT cd_ref, season,
        string_agg(coalesce(statut, 'NA'), ', ' ORDER BY ord) AS codes,
        string_agg(coalesce(criteres, 'NA'), ', ' ORDER BY ord) AS criteria
    FROM {{bird_assessments}}
    GROUP BY ALL
)
SELECT groupe, cd_ref, nullif(COLUMNS(* EXCLUDE (groupe, cd_ref)), '') AS "\0"
FROM (
    SELECT t.*, pn, pn_det, lrn, lrn_det,
        n.codes AS lrn_n, n.criteria AS lrn_n_det,
        h.codes AS lrn_h, h.criteria AS lrn_h_det,
        p.codes AS lrn_p, p.criteria AS lrn_p_det,
        dh, dh_det, "do", do_det
    FROM {{listed_animals}} t
    LEFT JOIN {{national_columns}} s ON s.cd_ref = t.cd_ref AND regne = 'Animalia'
    LEFT JOIN seasons n ON n.cd_ref = t.cd_ref AND n.season = 'N'
    LEFT JOIN seasons h ON h.cd_ref = t.cd_ref AND h.season = 'H'
    LEFT JOIN seasons p ON p.cd_ref = t.cd_ref AND p.season = 'P'
)
