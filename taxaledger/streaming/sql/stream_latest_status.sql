SELECT cd_ref, lb_type_statut, lb_adm_tr, update_id, code_statut, rq_statut, issued_at
FROM {{winning_notices}}
WHERE change_kind = 'set'
