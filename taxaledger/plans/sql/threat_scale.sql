SELECT *
FROM (VALUES ('LC', 1), ('NT', 2), ('VU', 3), ('EN', 4), ('CR', 5)) AS scale(code_statut, severity)
