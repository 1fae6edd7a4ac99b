-- Each sound line as two maps from column name: to its text, and to that text if all digits.
SELECT file_kind, file_name, line_no,
    map(names, texts) AS text,
    map(names, [nullif(regexp_extract(t, '^[0-9]+$'), '') FOR t IN texts]) AS digits
FROM (
    SELECT *, [cleaned[list_position(header, name)] FOR name IN names] AS texts
    FROM (SELECT * EXCLUDE text, list_distinct(header) AS names FROM {{sound_lines}})
)
