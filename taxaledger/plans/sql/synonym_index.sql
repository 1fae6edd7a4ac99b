SELECT t.cd_ref, t.lb_nom,
    count(s.cd_nom) AS synonym_count,
    coalesce(list(s.cd_nom ORDER BY s.cd_nom) FILTER (s.cd_nom IS NOT NULL), []) AS synonym_ids,
    string_agg(DISTINCT s.lb_nom, ' ; ' ORDER BY s.lb_nom)
        FILTER (s.lb_nom <> '' AND s.lb_nom IS DISTINCT FROM t.lb_nom) AS synonym_names
FROM {{accepted_names}} t LEFT JOIN taxref s ON s.cd_ref = t.cd_nom AND s.cd_nom <> t.cd_nom
GROUP BY ALL
