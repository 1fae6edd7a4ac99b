-- Every taxonomy row that an entry finds, with the rank of the way in which it does.
WITH entries AS {{normalised_entries}}, known AS {{normalised_names}}
SELECT entry_id, 1 AS way, cd_ref FROM entries JOIN known USING (cd_nom)
UNION ALL SELECT entry_id, 2, cd_ref FROM entries JOIN known ON cited = full_name
UNION ALL SELECT entry_id, 3, cd_ref FROM entries JOIN known ON cited = bare_name
