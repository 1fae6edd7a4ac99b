SELECT t.cd_ref, t.rang, t.lb_nom,
    count(*) AS descendants,
    count(*) FILTER (d.rang = 'ES') AS species,
    count(r.cd_ref) AS threatened
FROM {{ancestry}} a
JOIN taxref t ON t.cd_nom = ancestor
JOIN taxref d ON d.cd_nom = a.cd_ref
LEFT JOIN (SELECT DISTINCT cd_ref FROM {{mainland_red_list}} WHERE is_threatened) r
    ON r.cd_ref = a.cd_ref
WHERE hops > 0
GROUP BY ALL
