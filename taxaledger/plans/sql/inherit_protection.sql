WITH sources AS (
    SELECT cd_ref AS source_id, string_agg(nullif(code_statut, ''), ', ' ORDER BY ord) AS pn
    FROM (SELECT cd_ref, code_statut, min(ord) AS ord FROM {{mainland_protections}} GROUP BY ALL)
    GROUP BY ALL
)
SELECT cd_ref, source_id, hops, pn
FROM {{ancestry}} a JOIN sources ON source_id = ancestor
QUALIFY hops = min(hops) OVER (PARTITION BY cd_ref)
