SELECT t.regne,
    CASE
        WHEN coalesce(t.regne, '') NOT IN ('Animalia', 'Plantae') THEN 'kingdom'
        WHEN t.cd_ref IS DISTINCT FROM cd_nom THEN 'synonym'
        WHEN (rang IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
            OR t.regne = 'Plantae' AND rang IN ('FM', 'GN')) IS NOT TRUE THEN 'rank'
        WHEN coalesce(fr, '') NOT IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
            THEN 'presence'
        WHEN t.regne = 'Animalia' AND groupe IS NULL THEN 'group'
        ELSE 'listed'
    END AS outcome,
    count(DISTINCT cd_nom) AS names,
    count(ord) AS status_rows
FROM {{grouped_names}} t LEFT JOIN bdc b ON b.cd_ref = cd_nom
GROUP BY ALL
