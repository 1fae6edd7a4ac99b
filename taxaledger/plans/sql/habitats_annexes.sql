SELECT cd_ref, string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord) AS dh
FROM (
    SELECT cd_ref, code_statut, min(ord) AS ord
    FROM bdc
    WHERE lb_type_statut = 'Directive Habitat'
    GROUP BY ALL
)
GROUP BY cd_ref
