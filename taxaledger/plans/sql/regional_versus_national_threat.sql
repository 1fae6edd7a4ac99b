WITH birds AS (SELECT cd_nom AS cd_ref FROM taxref WHERE classe = 'Aves'),
assessments AS (
    SELECT cd_ref, code_statut FROM {{mainland_red_list}} r ANTI JOIN birds USING (cd_ref)
    UNION ALL
    SELECT cd_ref, statut FROM {{bird_assessments}} b SEMI JOIN birds USING (cd_ref)
    WHERE season = 'N'
)
SELECT region, cd_ref, category AS regional_category,
    arg_max(code_statut, scale.severity) AS national_category,
    c.severity - max(scale.severity) AS gap
FROM {{regional_categories}} c
JOIN assessments USING (cd_ref)
JOIN {{threat_scale}} scale USING (code_statut)
GROUP BY region, cd_ref, category, c.severity
