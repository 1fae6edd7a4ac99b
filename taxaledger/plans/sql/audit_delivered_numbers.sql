SELECT *, CASE
    WHEN value IS NULL THEN 'not_a_number' WHEN value = trunc(value) THEN 'whole' ELSE 'fraction'
END AS outcome
FROM (
    SELECT file_name, line_no, column_name, file_kind,
        trim(fields[list_position(header, column_name)], ' ') AS field_text,
        CASE
            WHEN regexp_full_match(field_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field_text AS DOUBLE))
            THEN try_cast(field_text AS DOUBLE)
        END AS value
    FROM {{sound_lines}} l, unnest(['cd_nom', 'cd_ref', 'cd_sup', 'habitat']) AS c(column_name)
)
WHERE NOT regexp_full_match(field_text, '\d*|null')
