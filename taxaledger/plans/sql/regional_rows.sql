SELECT region, cd_ref, ord, lb_type_statut, lb_adm_tr
FROM {{local_statuses}}
WHERE lb_type_statut IN ('Protection régionale', 'Liste rouge régionale')
