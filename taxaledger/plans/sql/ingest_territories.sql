SELECT row_number() OVER (ORDER BY file_name, line_no) AS ord,
    text['dep'] AS dep, text['anc_reg'] AS anc_reg, text['reg'] AS reg
FROM {{delivered_records}}
WHERE file_kind = 'dep'
