SELECT cd_ref, lb_type_statut, lb_adm_tr, code_statut, rq_statut, ord, NULL::BIGINT AS update_id
FROM bdc ANTI JOIN {{valid_notices}} n USING (cd_ref, lb_type_statut, lb_adm_tr)
UNION ALL
SELECT cd_ref, lb_type_statut, lb_adm_tr, code_statut, rq_statut, NULL, update_id
FROM {{winning_notices}}
WHERE change_kind = 'set'
