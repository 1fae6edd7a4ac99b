SELECT row_number() OVER (ORDER BY groupe, nom_vern NULLS LAST, cd_ref) AS position, *
FROM (
    SELECT groupe, cd_ref, nullif(lb_nom, '') AS lb_nom, nullif(nom_vern, '') AS nom_vern
    FROM {{listed_animals}}
)
