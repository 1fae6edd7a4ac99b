-- Every delivered line with its unquoted fields; null if it is empty or badly quoted.
WITH lines AS (
    SELECT file_kind, file_name, line_no,
        if(line_no = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text) AS text,
        CASE file_kind WHEN 'taxref' THEN chr(9) WHEN 'bdc' THEN ',' ELSE ';' END AS sep,
        '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep AS field
    FROM delivery_lines
)
SELECT file_kind, file_name, line_no, text,
    CASE WHEN text <> '' AND regexp_full_match(text || sep, '(?:' || field || ')+') THEN [
        if(starts_with(f, '"'), f[2:-2], f) FOR f IN regexp_extract_all(text || sep, field, 1)
    ] END AS fields
FROM lines
