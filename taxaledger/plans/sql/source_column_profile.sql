WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (
        SELECT 'taxref' AS table_name, column_name, value
        FROM taxref UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            regne, classe, ordre, famille, group2_inpn, rang, fr, lb_nom, nom_complet, nom_vern))
        UNION ALL
        SELECT 'bdc', column_name, value
        FROM bdc UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            regne, classe, group2_inpn, lb_type_statut, lb_adm_tr, code_statut, rq_statut))
    )
    GROUP BY ALL
)
SELECT table_name, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    coalesce(max(n) FILTER (value = ''), 0) AS empty_count,
    coalesce(max(n) FILTER (value = 'NA'), 0) AS na_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM counted
GROUP BY ALL
