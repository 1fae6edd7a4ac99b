WITH linked AS (
    SELECT t.*, r.cd_nom AS target, r.cd_ref AS target_ref, r.regne AS target_kingdom
    FROM taxref t LEFT JOIN taxref r ON r.cd_nom = t.cd_ref
)
SELECT cd_nom, 'no_ref' AS problem, NULL::BIGINT AS related_id FROM taxref WHERE cd_ref IS NULL
UNION ALL
SELECT cd_nom, 'unknown_ref', cd_ref FROM linked WHERE cd_ref IS NOT NULL AND target IS NULL
UNION ALL
SELECT cd_nom, 'ref_not_accepted', cd_ref FROM linked WHERE target IS DISTINCT FROM target_ref
UNION ALL
SELECT cd_nom, 'kingdom_differs', cd_ref FROM linked
WHERE regne <> target_kingdom AND '' NOT IN (regne, target_kingdom)
UNION ALL
SELECT cd_nom, 'unknown_parent', cd_sup FROM taxref WHERE cd_sup NOT IN (SELECT cd_nom FROM taxref)
UNION ALL
SELECT cd_nom, 'no_parent', NULL FROM {{accepted_names}}
WHERE cd_sup IS NULL AND rang IS DISTINCT FROM 'KD'
UNION ALL
SELECT cd_nom, 'no_name', NULL FROM taxref WHERE coalesce(lb_nom, '') = ''
