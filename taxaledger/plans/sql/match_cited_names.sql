WITH first_hits AS (
    SELECT * FROM {{entry_hits}}
    WHERE cd_ref IS NOT NULL
    QUALIFY way = min(way) OVER (PARTITION BY entry_id)
)
SELECT entry_id, list_name,
    coalesce(['id', 'full_name', 'name'][way], 'none') AS matched_by,
    count(DISTINCT h.cd_ref) AS candidates,
    if(candidates = 1, min(h.cd_ref), NULL) AS cd_ref
FROM extra_lists LEFT JOIN first_hits h USING (entry_id)
GROUP BY entry_id, list_name, way
