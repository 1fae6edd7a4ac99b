-- Sizes and changes of the fauna `Region` tables in `versions`, which has a column `version`.
WITH packed AS (
    SELECT version, region, cd_ref, [*COLUMNS('^(pr|lrr|znieff)')] AS cells FROM versions
)
SELECT coalesce(later.version, earlier.version + 1) AS version,
    coalesce(later.region, earlier.region) AS region,
    count(later.cells) AS row_count,
    coalesce(sum(list_count(later.cells)), 0)::BIGINT AS filled_cells,
    coalesce(sum(list_sum([strlen(cell) FOR cell IN later.cells])), 0)::BIGINT AS text_bytes,
    count(*) FILTER (earlier.cells IS NULL) AS inserted,
    count(earlier.version + later.version) FILTER (earlier.cells IS DISTINCT FROM later.cells)
        AS updated,
    count(*) FILTER (later.cells IS NULL) AS deleted
FROM packed later
FULL JOIN (FROM packed WHERE version < (SELECT max(version) FROM packed)) earlier
    ON earlier.version + 1 = later.version AND earlier.region = later.region
    AND earlier.cd_ref IS NOT DISTINCT FROM later.cd_ref
GROUP BY ALL
