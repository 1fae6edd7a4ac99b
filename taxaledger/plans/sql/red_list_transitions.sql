WITH rated AS (
    SELECT t.cd_ref AS taxon,
        max(severity) FILTER (NOT is_new) AS old_severity,
        max(severity) FILTER (is_new) AS new_severity,
        coalesce(arg_max(code_statut, severity) FILTER (NOT is_new), 'none') AS old_category,
        coalesce(arg_max(code_statut, severity) FILTER (is_new), 'none') AS new_category
    FROM (SELECT false AS is_new, * FROM bdc_prev UNION ALL SELECT true, * FROM bdc) b
    JOIN {{threat_scale}} scale USING (code_statut)
    JOIN taxref t ON cd_nom = b.cd_ref AND t.cd_ref IS NOT NULL
    WHERE lb_type_statut = 'Liste rouge nationale'
        AND lb_adm_tr IN ('France', 'France métropolitaine')
    GROUP BY taxon
)
SELECT old_category, new_category,
    CASE
        WHEN old_category = 'none' THEN 'new'
        WHEN new_category = 'none' THEN 'dropped'
        WHEN new_severity > old_severity THEN 'worse'
        WHEN new_severity < old_severity THEN 'better'
        ELSE 'same'
    END AS trend,
    count(*) AS taxa
FROM rated
GROUP BY ALL
