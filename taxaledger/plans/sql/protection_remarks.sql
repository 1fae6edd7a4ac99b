SELECT cd_ref, coalesce(string_agg(nullif(rq_statut, ''), ', ' ORDER BY ord), '') AS pn_det
FROM bdc
WHERE lb_type_statut = 'Protection nationale'
GROUP BY cd_ref
