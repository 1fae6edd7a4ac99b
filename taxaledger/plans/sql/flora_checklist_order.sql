SELECT row_number() OVER (ORDER BY lb_nom NULLS LAST, cd_ref) AS position, *
FROM (
    SELECT cd_ref, nullif(COLUMNS(['lb_nom', 'nom_complet', 'famille']), '') AS "\0"
    FROM {{listed_plants}}
)
