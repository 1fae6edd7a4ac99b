SELECT cd_ref, string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord) AS pn
FROM bdc
WHERE lb_type_statut = 'Protection nationale'
GROUP BY cd_ref
