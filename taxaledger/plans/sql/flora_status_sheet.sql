WITH regional AS (
    SELECT cd_ref,
        list(DISTINCT region) FILTER (lb_type_statut = 'Protection régionale') AS protected_in,
        list(DISTINCT region) FILTER (
            lb_type_statut = 'Liste rouge régionale' AND code_statut IN ('VU', 'EN', 'CR')
        ) AS threatened_in,
        list(DISTINCT region) FILTER (lb_type_statut = 'ZNIEFF Déterminantes') AS znieff_in
    FROM {{local_statuses}}
    WHERE regne = 'Plantae'
    GROUP BY cd_ref
),
red_list AS (
    SELECT cd_ref, arg_max(code_statut, severity) AS lrn
    FROM {{mainland_red_list}} r JOIN {{threat_scale}} scale USING (code_statut)
    WHERE regne = 'Plantae'
    GROUP BY cd_ref
)
SELECT cd_ref, lb_nom,
    cd_ref IN (SELECT cd_ref FROM {{mainland_protections}} WHERE regne = 'Plantae') AS pn,
    lrn,
    coalesce(list_sort(COLUMNS('.*_in$')), []) AS "\0"
FROM {{listed_plants}} t LEFT JOIN red_list USING (cd_ref) LEFT JOIN regional USING (cd_ref)
