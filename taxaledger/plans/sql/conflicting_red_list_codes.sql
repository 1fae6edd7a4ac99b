SELECT cd_ref, lb_type_statut, lb_adm_tr,
    string_agg(code_statut, ', ' ORDER BY ord) FILTER (is_first) AS codes,
    arg_max(code_statut, ord) AS last_code,
    arg_max(code_statut, severity) AS worst_code,
    count(*) AS status_rows
FROM (
    SELECT *,
        ord = min(ord) OVER (PARTITION BY cd_ref, lb_type_statut, lb_adm_tr, code_statut)
            AS is_first
    FROM bdc LEFT JOIN {{threat_scale}} scale USING (code_statut)
)
WHERE lb_type_statut IN ('Liste rouge nationale', 'Liste rouge régionale')
    AND cd_ref IS NOT NULL AND lb_adm_tr <> '' AND code_statut <> ''
GROUP BY ALL
HAVING count(DISTINCT code_statut) > 1
