SELECT *,
    nullif(trim(regexp_replace(lower(lb_nom), '[ \t\x{00A0}]+', ' ', 'g'), ' '), '') AS bare_name,
    nullif(trim(regexp_replace(lower(nom_complet), '[ \t\x{00A0}]+', ' ', 'g'), ' '), '')
        AS full_name
FROM taxref
