SELECT p.*, cd_ref FROM {{patch_rows}} p LEFT JOIN taxref USING (cd_nom)
