SELECT patch, p.cd_nom, p.cd_ref, lb_nom AS accepted_name,
    CASE
        WHEN p.cd_nom IS NULL THEN 'bad_id'
        WHEN p.cd_ref IS NULL THEN 'unknown'
        WHEN p.cd_nom = p.cd_ref THEN 'accepted'
        ELSE 'synonym'
    END AS outcome,
    nullif(count(p.cd_ref) OVER (PARTITION BY patch, p.cd_ref), 0) AS rows_for_taxon
FROM {{resolved_patches}} p LEFT JOIN taxref t ON t.cd_nom = p.cd_ref
