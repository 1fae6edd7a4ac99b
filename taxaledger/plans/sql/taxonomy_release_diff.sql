WITH paired AS (
    SELECT cd_nom, o.cd_nom IS NULL AS added, n.cd_nom IS NULL AS removed,
        o.cd_ref AS old_cd_ref, n.cd_ref AS new_cd_ref, to_json(o) AS old_row, to_json(n) AS new_row
    FROM taxref_prev o FULL JOIN taxref n USING (cd_nom)
)
SELECT cd_nom,
    CASE
        WHEN added THEN 'added'
        WHEN removed THEN 'removed'
        WHEN old_cd_ref IS NOT DISTINCT FROM new_cd_ref THEN 'edited'
        WHEN old_cd_ref = cd_nom THEN 'became_synonym'
        WHEN new_cd_ref = cd_nom THEN 'became_accepted'
        ELSE 'reassigned'
    END AS change,
    old_cd_ref, new_cd_ref,
    if(added OR removed, [], list_sort([
        name FOR name IN json_keys(new_row)
        IF json_extract_string(old_row, name) IS DISTINCT FROM json_extract_string(new_row, name)
    ])) AS changed_columns
FROM paired
WHERE old_row IS DISTINCT FROM new_row
