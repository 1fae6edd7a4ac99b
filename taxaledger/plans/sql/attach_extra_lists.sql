SELECT cd_ref, lb_nom,
    max('Oui') FILTER (list_name = 'wetland') AS wetland,
    max('Oui') FILTER (list_name = 'invasive') AS invasive,
    count(entry_id) AS entries
FROM {{listed_plants}} t LEFT JOIN {{match_cited_names}} m USING (cd_ref)
GROUP BY ALL
