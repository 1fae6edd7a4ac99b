-- The sound data lines with their header and their values, cleaned as each kind requires.
SELECT *, CASE file_kind
    WHEN 'dep' THEN [nullif(nullif(trim(f, ' '), ''), 'NA') FOR f IN fields]
    WHEN 'bdc' THEN [nullif(replace(trim(f, ' '), '""', '"'), 'null') FOR f IN fields]
    WHEN 'lrr_paca_birds' THEN [nullif(replace(f, '""', '"'), 'null') FOR f IN fields]
    ELSE [nullif(trim(f, ' '), 'null') FOR f IN fields]
END AS cleaned
FROM {{split_lines}} l JOIN {{file_headers}} h USING (file_kind, file_name)
WHERE line_no > 1 AND len(fields) = len(header)
