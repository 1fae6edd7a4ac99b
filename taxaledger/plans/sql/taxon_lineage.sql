SELECT cd_ref,
    list(ancestor ORDER BY hops)[2:] AS ancestors,
    max(hops) AS depth,
    CASE
        WHEN last(cd_sup ORDER BY hops) IS NULL THEN 'root'
        WHEN list_contains(list(ancestor), last(cd_sup ORDER BY hops)) THEN 'loop'
        ELSE 'broken'
    END AS ending,
    arg_min(ancestor, hops) FILTER (rang = 'ES') AS species_id,
    arg_min(ancestor, hops) FILTER (rang = 'GN') AS genus_id
FROM {{ancestry}}
GROUP BY cd_ref
