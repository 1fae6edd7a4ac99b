WITH red_list AS (
    SELECT * FROM {{local_statuses}}
    WHERE regne = 'Animalia' AND lb_type_statut = 'Liste rouge régionale' AND cd_ref IS NOT NULL
),
displaced AS (
    SELECT 'lrn_birds' AS patch, ord, cd_ref, code_statut FROM {{mainland_red_list}}
    WHERE regne = 'Animalia' AND classe = 'Aves'
    UNION
    SELECT 'lrr_paca_birds', ord, cd_ref, code_statut FROM red_list
    WHERE region = 'Provence-Alpes-Côte-d''Azur' AND classe = 'Aves'
    UNION
    SELECT 'lrr_aura_birds', ord, cd_ref, code_statut FROM red_list
    WHERE current_region = 'Auvergne-Rhône-Alpes' AND classe = 'Aves'
    UNION
    SELECT 'lrr_aura', ord, cd_ref, code_statut FROM red_list
    WHERE current_region = 'Auvergne-Rhône-Alpes'
        AND (classe IN ('Mammalia', 'Amphibia') OR group2_inpn = 'Reptiles')
),
covered AS (
    SELECT patch, cd_ref FROM {{resolved_patches}}
    UNION SELECT 'lrn_birds', cd_ref FROM {{bird_assessments}}
)
SELECT patch, cd_ref, count(*) AS status_rows,
    string_agg(DISTINCT code_statut, ', ' ORDER BY code_statut) FILTER (code_statut <> '') AS codes
FROM displaced ANTI JOIN covered USING (patch, cd_ref)
GROUP BY ALL
