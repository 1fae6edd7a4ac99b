SELECT b.cd_ref,
    CASE
        WHEN b.cd_ref IS NULL THEN 'no_id' WHEN cd_nom IS NULL THEN 'unknown' ELSE 'not_accepted'
    END AS reason,
    t.cd_ref AS points_to,
    count(*) AS status_rows,
    count(DISTINCT lb_type_statut) AS status_types,
    min(ord) AS first_ord
FROM bdc b LEFT JOIN taxref t ON cd_nom = b.cd_ref
WHERE (cd_nom = t.cd_ref) IS NOT TRUE
GROUP BY ALL
