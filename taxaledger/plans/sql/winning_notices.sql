SELECT * FROM {{valid_notices}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY cd_ref, lb_type_statut, lb_adm_tr ORDER BY issued_at DESC, update_id DESC
)
