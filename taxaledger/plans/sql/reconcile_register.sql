WITH reached AS {{local_statuses}},
fed AS (
    SELECT ord, list_sort(list(region)) AS fed_regions
    FROM (
        SELECT ord, region FROM {{unpatched_red_list}}
        UNION
        SELECT ord, region FROM reached
        WHERE regne = 'Plantae' OR lb_type_statut <> 'Liste rouge régionale'
    )
    GROUP BY ord
),
listed AS (
    SELECT 'Animalia' AS regne, cd_ref, true AS is_listed FROM {{listed_animals}}
    UNION ALL
    SELECT 'Plantae', cd_ref, true FROM {{listed_plants}}
),
layered AS (
    SELECT *, CASE
        WHEN coalesce(regne, '') NOT IN ('Animalia', 'Plantae') THEN NULL
        WHEN lb_type_statut IN ('Protection nationale', 'Liste rouge nationale', 'Directive Habitat')
            OR lb_type_statut = 'Directive Oiseaux' AND regne = 'Animalia' THEN 'Liste'
        WHEN lb_type_statut
            IN ('Protection régionale', 'Liste rouge régionale', 'ZNIEFF Déterminantes')
            OR lb_type_statut = 'Protection départementale' AND regne = 'Plantae' THEN 'Region'
    END AS layer
    FROM bdc LEFT JOIN fed USING (ord) LEFT JOIN listed USING (regne, cd_ref)
),
judged AS (
    SELECT *, layer = 'Liste' AND regne = 'Animalia' AS on_fauna_list, CASE
        WHEN coalesce(regne, '') NOT IN ('Animalia', 'Plantae') THEN 'other_kingdom'
        WHEN layer IS NULL THEN 'unused_type'
        WHEN layer = 'Region' AND ord NOT IN (SELECT ord FROM reached) THEN 'territory'
        WHEN layer = 'Region' THEN if(fed_regions IS NULL, 'class', 'published')
        WHEN on_fauna_list AND coalesce(lb_adm_tr, '') NOT IN ('France', 'France métropolitaine')
            THEN 'territory'
        WHEN on_fauna_list AND lb_type_statut = 'Liste rouge nationale'
            AND coalesce(classe, 'Aves') = 'Aves' THEN 'class'
        ELSE if(is_listed, 'published', 'not_listed')
    END AS fate
    FROM layered
)
SELECT ord, cd_ref, regne, layer, fate,
    if(layer = 'Region' AND fate = 'published', fed_regions, []) AS regions
FROM judged
