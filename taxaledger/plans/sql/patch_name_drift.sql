SELECT patch, cited_id, o.cd_ref AS old_cd_ref, n.cd_ref AS new_cd_ref,
    CASE WHEN n.cd_ref IS NULL THEN 'lost' WHEN o.cd_ref IS NULL THEN 'found' ELSE 'moved' END
        AS drift,
    count(*) AS patch_rows
FROM (
    SELECT patch, cd_nom AS cited_id FROM {{patch_rows}}
    UNION ALL SELECT 'lrn_birds', cd_ref FROM lrn_birds
) cited
LEFT JOIN taxref_prev o ON o.cd_nom = cited_id
LEFT JOIN taxref n ON n.cd_nom = cited_id
WHERE o.cd_ref IS DISTINCT FROM n.cd_ref
GROUP BY ALL
