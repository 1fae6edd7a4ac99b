SELECT DISTINCT * FROM status_updates
WHERE cd_ref IS NOT NULL AND issued_at IS NOT NULL AND lb_type_statut <> '' AND lb_adm_tr <> ''
    AND change_kind IN ('set', 'withdraw')
