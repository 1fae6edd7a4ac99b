SELECT cd_nom,
    count(*) AS lines,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (file_name, line_no)))) AS variants,
    min(t.file_name) AS file_name,
    first(t.line_no ORDER BY t.file_name, t.line_no) AS line_no
FROM {{ingest_taxonomy}} t
WHERE cd_nom IS NOT NULL
GROUP BY cd_nom
HAVING count(*) > 1
