SELECT region, cd_ref,
    string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord)
        FILTER (lb_type_statut = 'Protection régionale') AS pr,
    string_agg(coalesce(code_statut, 'NA'), ', ' ORDER BY ord)
        FILTER (lb_type_statut = 'Liste rouge régionale') AS lrr
FROM {{local_statuses}}
WHERE lb_type_statut IN ('Protection régionale', 'Liste rouge régionale')
GROUP BY ALL
