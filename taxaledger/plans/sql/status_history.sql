WITH events AS (
    SELECT * FROM {{valid_notices}}
    QUALIFY update_id
        = max(update_id) OVER (PARTITION BY cd_ref, lb_type_statut, lb_adm_tr, issued_at)
),
boundaries AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY cd_ref, lb_type_statut, lb_adm_tr ORDER BY issued_at)
    QUALIFY change_kind = 'withdraw'
        OR lag(change_kind) OVER w IS DISTINCT FROM 'set'
        OR lag(code_statut) OVER w IS DISTINCT FROM code_statut
)
SELECT cd_ref, lb_type_statut, lb_adm_tr,
    (count(*) FILTER (change_kind = 'set') OVER w)::INTEGER AS version,
    update_id, code_statut, issued_at AS valid_from, lead(issued_at) OVER w AS valid_to
FROM boundaries
WINDOW w AS (PARTITION BY cd_ref, lb_type_statut, lb_adm_tr ORDER BY issued_at)
QUALIFY change_kind = 'set'
