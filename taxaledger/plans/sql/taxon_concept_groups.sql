WITH RECURSIVE both_releases AS (
    SELECT cd_nom, cd_ref, false AS is_new FROM taxref_prev
    UNION ALL SELECT cd_nom, cd_ref, true FROM taxref
),
links AS (
    SELECT unnest([cd_nom, cd_ref]) AS here, unnest([cd_ref, cd_nom]) AS there
    FROM both_releases
    WHERE cd_ref IN (SELECT cd_nom FROM both_releases)
),
reached AS (
    SELECT cd_nom, cd_nom AS origin FROM both_releases
    UNION
    SELECT there, origin FROM reached JOIN links ON here = cd_nom AND origin < there
),
members AS (SELECT cd_nom, min(origin) AS group_id FROM reached GROUP BY cd_nom),
totals AS (
    SELECT group_id, count(DISTINCT cd_nom) AS group_size,
        count(*) FILTER (cd_nom = cd_ref AND NOT is_new) AS old_taxa,
        count(*) FILTER (cd_nom = cd_ref AND is_new) AS new_taxa
    FROM members JOIN both_releases USING (cd_nom)
    GROUP BY group_id
)
SELECT *, CASE
    WHEN old_taxa + new_taxa = 0 THEN 'unaccepted'
    WHEN old_taxa = 0 THEN 'new'
    WHEN new_taxa = 0 THEN 'gone'
    WHEN old_taxa + new_taxa = 2 THEN 'stable'
    WHEN old_taxa = 1 THEN 'split'
    WHEN new_taxa = 1 THEN 'merged'
    ELSE 'reshuffled'
END AS kind
FROM members JOIN totals USING (group_id)
