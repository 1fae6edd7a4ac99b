SELECT * FROM taxref WHERE cd_nom = cd_ref
