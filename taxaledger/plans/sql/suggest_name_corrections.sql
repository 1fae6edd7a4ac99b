-- DuckDB measures edits in bytes, so the other characters first get an unused byte each.
WITH entries AS (
    SELECT * FROM {{normalised_entries}} e ANTI JOIN {{entry_hits}} h USING (entry_id)
),
known AS {{normalised_names}},
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT cited AS name FROM entries UNION SELECT bare_name FROM known),
        unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letters(letter)
)
SELECT entry_id, k.cd_nom, cd_ref, lb_nom, levenshtein(e.spelling, k.spelling)::INTEGER AS distance
FROM (SELECT *, translate(cited, wide, narrow) AS spelling FROM entries, alphabet) e
JOIN (SELECT *, translate(bare_name, wide, narrow) AS spelling FROM known, alphabet) k
    ON length(k.spelling) BETWEEN length(e.spelling) - 2 AND length(e.spelling) + 2
WHERE distance <= 2
