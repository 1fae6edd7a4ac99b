WITH pieces AS (
    SELECT cd_ref,
        trim(regexp_replace(lower(piece), '[ \t\x{00A0}]+', ' ', 'g'), ' ') AS common_name,
        min(place) AS place
    FROM {{accepted_names}} t, unnest(string_split(nom_vern, ',')) WITH ORDINALITY p(piece, place)
    GROUP BY ALL
)
SELECT common_name, cd_ref,
    row_number() OVER (PARTITION BY cd_ref ORDER BY place)::INTEGER AS name_order,
    count(*) OVER (PARTITION BY common_name) AS taxa_sharing
FROM pieces
WHERE common_name <> ''
