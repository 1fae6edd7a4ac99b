SELECT source, regne AS kingdom, count(*) AS "rows", count(DISTINCT cd_ref) AS taxa
FROM (
    SELECT 'taxref' AS source, regne, cd_ref FROM taxref
    UNION ALL
    SELECT 'bdc', regne, cd_ref FROM bdc
)
WHERE regne IN ('Animalia', 'Plantae')
GROUP BY ALL
