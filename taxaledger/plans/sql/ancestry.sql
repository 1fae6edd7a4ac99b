-- Every accepted taxon with itself, at 0 hops, and with each of its ancestors.
WITH RECURSIVE accepted AS {{accepted_names}},
walk AS (
    SELECT cd_nom AS cd_ref, cd_nom AS ancestor, 0 AS hops, rang, cd_sup, [cd_nom] AS seen
    FROM accepted
    UNION ALL
    SELECT w.cd_ref, p.cd_nom, hops + 1, p.rang, p.cd_sup, list_append(seen, p.cd_nom)
    FROM walk w JOIN accepted p ON p.cd_nom = w.cd_sup
    WHERE NOT list_contains(seen, p.cd_nom)
)
SELECT * EXCLUDE seen FROM walk
