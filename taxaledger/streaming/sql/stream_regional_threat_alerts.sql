SELECT update_id, region, cd_ref, category AS old_code, code_statut AS new_code, issued_at
FROM {{valid_notices}} n
JOIN {{current_regions}} r ON lb_adm_tr IN (region, current_region)
JOIN {{threat_scale}} scale USING (code_statut)
LEFT JOIN {{regional_categories}} published USING (region, cd_ref)
WHERE lb_type_statut = 'Liste rouge régionale' AND change_kind = 'set'
    AND code_statut IN ('VU', 'EN', 'CR')
    AND (category IS NULL OR scale.severity > published.severity)
