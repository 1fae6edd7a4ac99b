WITH departments AS (
    SELECT d.dep AS department, list(region) || list(current_region) AS region_names
    FROM dep d JOIN {{current_regions}} r ON anc_reg = region
    WHERE d.dep IS NOT NULL
    GROUP BY ALL
)
SELECT department, cd_ref,
    cd_ref IN (SELECT cd_ref FROM {{mainland_protections}}) AS pn,
    bool_or(lb_type_statut = 'Protection régionale') AS pr,
    bool_or(lb_type_statut = 'Protection départementale') AS pd,
    bool_or(lb_type_statut = 'ZNIEFF Déterminantes') AS znieff,
    arg_max(code_statut, severity) FILTER (lb_type_statut = 'Liste rouge régionale') AS lrr
FROM departments
JOIN bdc ON CASE
    WHEN lb_type_statut IN ('Protection régionale', 'Liste rouge régionale')
        THEN list_contains(region_names, lb_adm_tr)
    WHEN lb_type_statut = 'Protection départementale' THEN lb_adm_tr = department
    WHEN lb_type_statut = 'ZNIEFF Déterminantes'
        THEN lb_adm_tr = department OR list_contains(region_names, lb_adm_tr)
END
LEFT JOIN {{threat_scale}} scale USING (code_statut)
WHERE cd_ref IS NOT NULL
GROUP BY department, cd_ref
