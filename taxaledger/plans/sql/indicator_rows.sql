SELECT region, cd_ref, ord, lb_adm_tr
FROM {{local_statuses}}
WHERE lb_type_statut = 'ZNIEFF Déterminantes'
