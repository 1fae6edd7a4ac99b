SELECT c.region, c.cd_ref, lb_nom, category
FROM {{regional_categories}} c
ANTI JOIN {{mainland_protections}} p USING (cd_ref)
ANTI JOIN (SELECT * FROM {{local_statuses}} WHERE lb_type_statut LIKE 'Protection %') l
    USING (region, cd_ref)
LEFT JOIN taxref ON cd_nom = c.cd_ref
WHERE category IN ('VU', 'EN', 'CR')
