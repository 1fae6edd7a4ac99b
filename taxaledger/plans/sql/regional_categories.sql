SELECT region, cd_ref, max(severity) AS severity, arg_max(code_statut, severity) AS category
FROM {{local_statuses}} s JOIN {{threat_scale}} scale USING (code_statut)
WHERE lb_type_statut = 'Liste rouge régionale' AND cd_ref IS NOT NULL
GROUP BY ALL
