WITH lists AS (
    SELECT region, coalesce(list(DISTINCT cd_ref) FILTER (cd_ref IS NOT NULL), []) AS taxa
    FROM {{former_regions}} r LEFT JOIN {{indicator_rows}} i USING (region)
    GROUP BY region
)
SELECT a.region AS region_a, b.region AS region_b, len(a.taxa) AS taxa_a, len(b.taxa) AS taxa_b,
    len(list_intersect(a.taxa, b.taxa)) AS shared,
    shared / nullif(taxa_a + taxa_b - shared, 0) AS jaccard
FROM lists a JOIN lists b ON a.region < b.region
