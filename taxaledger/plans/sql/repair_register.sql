WITH spellings AS (
    SELECT lb_type_statut, min(lb_adm_tr) AS spelling,
        regexp_replace(lower(strip_accents(lb_adm_tr)), '[^a-z0-9]', '', 'g') AS folded
    FROM {{valid_territories}}
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT b.* REPLACE (
        coalesce(accepted_id, cd_ref) AS cd_ref, coalesce(spelling, lb_adm_tr) AS lb_adm_tr
    ),
    if(accepted_id <> b.cd_ref, ['cd_ref'], []) || if(spelling <> b.lb_adm_tr, ['lb_adm_tr'], [])
        AS repaired
FROM bdc b
LEFT JOIN {{resolve_synonym_chains}} c ON cd_nom = cd_ref
LEFT JOIN spellings s ON s.lb_type_statut = b.lb_type_statut AND folded <> ''
    AND folded = regexp_replace(lower(strip_accents(lb_adm_tr)), '[^a-z0-9]', '', 'g')
