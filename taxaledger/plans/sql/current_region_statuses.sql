SELECT s.current_region, cd_ref,
    (SELECT count(*) FROM {{current_regions}} r WHERE r.current_region = s.current_region)
        AS former_regions,
    count(DISTINCT region) FILTER (lb_type_statut = 'Protection régionale') AS protected_in,
    count(DISTINCT region) FILTER (lb_type_statut = 'ZNIEFF Déterminantes') AS znieff_in,
    count(DISTINCT region) FILTER (category IS NOT NULL) AS assessed_in,
    arg_min(category, severity) AS best_category,
    arg_max(category, severity) AS worst_category
FROM {{local_statuses}} s LEFT JOIN {{regional_categories}} c USING (region, cd_ref)
WHERE lb_type_statut <> 'Protection départementale'
    AND s.current_region IS NOT NULL AND cd_ref IS NOT NULL
GROUP BY s.current_region, cd_ref
