SELECT *, CASE
    WHEN ordre = 'Orthoptera' THEN 'Orthoptères'
    WHEN classe = 'Mammalia' AND ordre NOT IN ('', 'Chiroptera') AND habitat IN (3, 8)
        THEN 'Mammifères'
    WHEN ordre = 'Coleoptera' THEN 'Coléoptères'
    WHEN ordre = 'Odonata' THEN 'Odonates'
    WHEN classe = 'Amphibia' THEN 'Amphibiens'
    WHEN classe = 'Aves' THEN 'Avifaune'
    WHEN group2_inpn = 'Reptiles' THEN 'Reptiles'
    WHEN ordre = 'Lepidoptera' THEN 'Lépidoptères'
    WHEN ordre = 'Chiroptera' THEN 'Chiroptères'
END AS groupe
FROM taxref
