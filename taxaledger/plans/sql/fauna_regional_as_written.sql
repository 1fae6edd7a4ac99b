WITH corrected AS {{fauna_regional_statuses}},
unpatched AS (SELECT region FROM {{patched_regions}} WHERE bird_patch IS NULL)
SELECT * FROM corrected ANTI JOIN unpatched USING (region)
UNION ALL BY NAME
SELECT DISTINCT s.region, s.cd_ref, pr, pr_det, znieff, znieff_det
FROM {{local_statuses}} s
SEMI JOIN unpatched USING (region)
LEFT JOIN corrected c ON c.region = s.region AND c.cd_ref IS NOT DISTINCT FROM s.cd_ref
WHERE regne = 'Animalia' AND lb_type_statut <> 'Protection départementale'
