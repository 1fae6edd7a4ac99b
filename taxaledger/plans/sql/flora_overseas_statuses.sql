WITH sided AS (
    SELECT *, coalesce(lb_adm_tr, '') NOT IN ('France', 'France métropolitaine') AS outside,
        ord = min(ord) OVER (PARTITION BY cd_ref, lb_type_statut, outside, code_statut)
            AND code_statut <> '' AS is_listed
    FROM {{flora_national_statuses}} s SEMI JOIN {{listed_plants}} t USING (cd_ref)
)
SELECT cd_ref, lb_type_statut,
    string_agg(code_statut, ', ' ORDER BY ord) FILTER (is_listed AND NOT outside) AS mainland_codes,
    string_agg(code_statut, ', ' ORDER BY ord) FILTER (is_listed AND outside) AS outside_codes,
    coalesce(list_sort(list(DISTINCT lb_adm_tr) FILTER (outside AND lb_adm_tr <> '')), [])
        AS territories,
    bool_and(outside) AS outside_only
FROM sided
GROUP BY ALL
HAVING bool_or(outside)
