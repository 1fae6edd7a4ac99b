WITH amended AS (
    SELECT row_number() OVER (ORDER BY m.ord NULLS LAST, update_id) AS ord,
        m.* EXCLUDE (ord, update_id), if(m.ord IS NULL, t.regne, b.regne) AS regne
    FROM {{apply_status_updates}} m
    LEFT JOIN bdc b ON b.ord = m.ord
    LEFT JOIN taxref t ON t.cd_nom = m.cd_ref
)
SELECT * FROM (WITH bdc AS (SELECT * FROM amended) SELECT * FROM {{flora_regional_statuses}})
