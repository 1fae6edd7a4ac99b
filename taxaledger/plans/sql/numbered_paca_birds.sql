SELECT * EXCLUDE value, if(value = trunc(value), try_cast(value AS BIGINT), NULL) AS name_id
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(cd_nom::VARCHAR, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(cd_nom AS DECIMAL(38, 18))
    END AS value
    FROM lrr_paca_birds
)
