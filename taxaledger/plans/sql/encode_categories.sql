WITH levels AS (
    SELECT name, text,
        row_number() OVER (PARTITION BY name ORDER BY text COLLATE fr, encode(text)) AS level
    FROM (
        SELECT DISTINCT name, text
        FROM bdc UNPIVOT (text FOR name IN (lb_type_statut, lb_adm_tr, code_statut, rq_statut))
        WHERE text <> ''
    )
)
SELECT ord, cd_ref, t.level AS type_level, a.level AS territory_level,
    c.level AS code_level, r.level AS remark_level
FROM bdc
LEFT JOIN levels t ON t.name = 'lb_type_statut' AND t.text = lb_type_statut
LEFT JOIN levels a ON a.name = 'lb_adm_tr' AND a.text = lb_adm_tr
LEFT JOIN levels c ON c.name = 'code_statut' AND c.text = code_statut
LEFT JOIN levels r ON r.name = 'rq_statut' AND r.text = rq_statut
