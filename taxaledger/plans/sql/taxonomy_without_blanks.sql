SELECT cd_nom, cd_ref, cd_sup,
    nullif(COLUMNS(['regne', 'classe', 'ordre', 'famille', 'group2_inpn', 'rang', 'fr']), '')
        AS "\0",
    habitat,
    nullif(COLUMNS(['lb_nom', 'nom_complet', 'nom_vern']), '') AS "\0"
FROM taxref
