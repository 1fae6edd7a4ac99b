SELECT unnest(['Protection régionale', 'Liste rouge régionale', 'ZNIEFF Déterminantes'])
    AS lb_type_statut, lb_adm_tr
FROM (SELECT unnest([region, current_region]) AS lb_adm_tr FROM {{current_regions}})
UNION
SELECT unnest(['Protection départementale', 'ZNIEFF Déterminantes']), d.dep
FROM dep d
WHERE anc_reg IS NOT NULL
