SELECT row_number() OVER (ORDER BY file_name, line_no) AS ord,
    upper(right(file_kind, 1)) AS season,
    try_cast(digits['cd_ref'] AS BIGINT) AS cd_ref,
    text['rang'] AS rang, text['statut'] AS statut, text['criteres'] AS criteres
FROM {{delivered_records}}
WHERE file_kind IN ('lrn_n', 'lrn_h', 'lrn_p')
