-- The regional red-list rows of animals that no patch displaces, with their season.
SELECT s.*, if(classe = 'Aves', 'N', 'all') AS season
FROM {{local_statuses}} s JOIN {{patched_regions}} r USING (region)
WHERE regne = 'Animalia' AND lb_type_statut = 'Liste rouge régionale' AND CASE
    WHEN classe = 'Aves' THEN bird_patch IS NULL
    WHEN vertebrate_patch IS NULL THEN classe IS NOT NULL
    ELSE coalesce(classe, '') NOT IN ('Mammalia', 'Amphibia') AND group2_inpn <> 'Reptiles'
END
