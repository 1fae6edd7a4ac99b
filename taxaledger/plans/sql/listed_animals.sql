SELECT groupe, cd_ref, lb_nom, nom_complet, nom_vern, classe, ordre, famille
FROM {{grouped_names}}
WHERE regne = 'Animalia' AND cd_nom = cd_ref AND groupe <> ''
    AND rang IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND fr IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
