SELECT region, regne, cd_ref, 'Oui' AS znieff,
    string_agg(nullif(rq_statut, ''), ' ; ' ORDER BY ord) AS znieff_det,
    sum(copies)::BIGINT AS status_rows
FROM (
    SELECT region, regne, cd_ref, rq_statut, min(ord) AS ord, count(*) AS copies
    FROM {{local_statuses}}
    WHERE lb_type_statut = 'ZNIEFF Déterminantes'
    GROUP BY ALL
)
GROUP BY ALL
