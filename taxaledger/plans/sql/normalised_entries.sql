SELECT *,
    nullif(trim(regexp_replace(lower(nom_cite), '[ \t\x{00A0}]+', ' ', 'g'), ' '), '') AS cited
FROM extra_lists
