WITH texts AS (
    SELECT file_kind, column_name, trim(fields[list_position(header, column_name)], ' ') AS value,
        value NOT IN ('', if(file_kind = 'dep', 'NA', 'null')) AS is_present
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{sound_lines}})
)
SELECT file_kind, column_name,
    CASE
        WHEN count(*) FILTER (is_present) = 0 THEN 'empty'
        WHEN bool_and(lower(value) IN ('true', 'false')) FILTER (is_present) THEN 'boolean'
        WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) FILTER (is_present) THEN 'long'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            FILTER (is_present) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (is_present) AS present,
    count(*) FILTER (NOT is_present) AS missing
FROM (SELECT DISTINCT file_kind, unnest(header) AS column_name FROM {{file_headers}}) announced
LEFT JOIN texts USING (file_kind, column_name)
GROUP BY file_kind, column_name
