SELECT s.cd_ref, lb_nom,
    CASE
        WHEN cd_nom IS NULL THEN 'unknown'
        WHEN t.regne IS DISTINCT FROM 'Plantae' THEN 'kingdom'
        WHEN t.cd_ref IS DISTINCT FROM cd_nom THEN 'synonym'
        WHEN coalesce(rang, '') NOT IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO') THEN 'rank'
        ELSE 'presence'
    END AS reason,
    count(DISTINCT region) AS regions
FROM {{local_statuses}} s
ANTI JOIN {{listed_plants}} listed USING (cd_ref)
LEFT JOIN taxref t ON cd_nom = s.cd_ref
WHERE s.regne = 'Plantae' AND s.cd_ref IS NOT NULL
GROUP BY ALL
