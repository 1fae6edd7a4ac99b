SELECT
    row_number() OVER (ORDER BY region COLLATE fr, encode(region), cd_ref NULLS LAST) AS position,
    region, cd_ref, count(*) AS status_rows
FROM {{regional_rows}}
GROUP BY region, cd_ref
