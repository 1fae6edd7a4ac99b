SELECT * FROM taxref
WHERE rang IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND fr IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
