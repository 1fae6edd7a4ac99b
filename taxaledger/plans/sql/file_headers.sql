SELECT file_kind, file_name, [lower(replace(f, '""', '"')) FOR f IN fields] AS header
FROM {{split_lines}}
WHERE line_no = 1
