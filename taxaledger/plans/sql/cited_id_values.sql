SELECT cd_nom, CASE
    WHEN regexp_full_match(cd_nom, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(cd_nom AS DOUBLE))
    THEN try_cast(cd_nom AS DOUBLE)
END AS number, name_id
FROM {{numbered_paca_birds}}
