SELECT cd_ref, coalesce(string_agg(nullif(rq_statut, ''), ' ; ' ORDER BY ord), '') AS znieff_det
FROM (
    SELECT cd_ref, rq_statut, min(ord) AS ord
    FROM bdc
    WHERE lb_type_statut = 'ZNIEFF Déterminantes'
    GROUP BY ALL
)
GROUP BY cd_ref
