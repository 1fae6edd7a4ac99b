WITH mainland_species AS (
    SELECT regne, classe, ordre, famille,
        cd_ref IN (SELECT cd_ref FROM {{mainland_red_list}}) AS is_assessed,
        cd_ref IN (SELECT cd_ref FROM {{mainland_red_list}} WHERE is_threatened) AS is_threatened,
        cd_ref IN (SELECT cd_ref FROM {{mainland_protections}}) AS is_protected
    FROM {{names_of_listed_rank_and_presence}}
    WHERE cd_nom = cd_ref AND rang = 'ES'
)
SELECT depth::INTEGER AS depth,
    if(depth >= 1, nullif(regne, ''), NULL) AS regne,
    if(depth >= 2, nullif(classe, ''), NULL) AS classe,
    if(depth >= 3, nullif(ordre, ''), NULL) AS ordre,
    if(depth >= 4, nullif(famille, ''), NULL) AS famille,
    count(*) AS species,
    count(*) FILTER (is_assessed) AS assessed,
    count(*) FILTER (is_threatened) AS threatened,
    count(*) FILTER (is_protected) AS protected
FROM mainland_species, range(5) AS depths(depth)
GROUP BY 1, 2, 3, 4, 5
