WITH splits AS (
    SELECT o.cd_ref, count(DISTINCT n.cd_ref) AS taxa
    FROM taxref_prev o JOIN taxref n USING (cd_nom)
    GROUP BY ALL
)
SELECT ord, b.cd_ref AS old_cd_ref, t.cd_ref AS new_cd_ref, lb_type_statut, lb_adm_tr, code_statut,
    CASE WHEN t.cd_ref IS NULL THEN 'lost' WHEN t.cd_ref = b.cd_ref THEN 'same' ELSE 'moved' END
        AS outcome,
    coalesce(taxa, 0) AS successors,
    outcome = 'lost' OR successors > 1 AS needs_review
FROM bdc_prev b
LEFT JOIN taxref t ON cd_nom = b.cd_ref
LEFT JOIN splits s ON s.cd_ref = b.cd_ref
