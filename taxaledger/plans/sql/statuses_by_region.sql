SELECT region, ord, cd_ref, lb_type_statut, lb_adm_tr, code_statut,
    CASE lb_adm_tr
        WHEN region THEN 'former' WHEN current_region THEN 'current' ELSE 'department'
    END AS matched_level
FROM {{local_statuses}}
WHERE lb_type_statut <> 'Protection départementale'
