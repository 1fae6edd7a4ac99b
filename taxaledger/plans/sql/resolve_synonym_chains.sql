WITH RECURSIVE ended AS (
    SELECT cd_nom, 'resolved' AS outcome, cd_nom AS accepted_id, 0 AS hops FROM {{accepted_names}}
    UNION ALL
    SELECT t.cd_nom, 'broken', NULL, NULL FROM taxref t ANTI JOIN taxref r ON r.cd_nom = t.cd_ref
),
reached AS (
    SELECT * FROM ended
    UNION ALL
    SELECT t.cd_nom, outcome, accepted_id, hops + 1
    FROM reached r JOIN taxref t ON t.cd_ref = r.cd_nom AND t.cd_nom <> t.cd_ref
)
SELECT cd_nom, coalesce(outcome, 'loop') AS outcome, accepted_id, hops
FROM taxref LEFT JOIN reached USING (cd_nom)
