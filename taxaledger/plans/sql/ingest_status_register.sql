SELECT row_number() OVER (ORDER BY file_name, line_no) AS ord,
    try_cast(digits['cd_ref'] AS BIGINT) AS cd_ref,
    text['regne'] AS regne, text['classe'] AS classe, text['group2_inpn'] AS group2_inpn,
    text['lb_type_statut'] AS lb_type_statut, text['lb_adm_tr'] AS lb_adm_tr,
    text['code_statut'] AS code_statut, text['rq_statut'] AS rq_statut
FROM {{delivered_records}}
WHERE file_kind = 'bdc'
