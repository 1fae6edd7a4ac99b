SELECT 1::BIGINT AS record_no,
    '"ORD";"CD_REF";"REGNE";"CLASSE";"GROUP2_INPN";'
    || '"LB_TYPE_STATUT";"LB_ADM_TR";"CODE_STATUT";"RQ_STATUT"' AS record_text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY ord),
    concat_ws(';', ord, coalesce(cd_ref::VARCHAR, 'NA'), array_to_string(
        [coalesce('"' || replace(t, '"', '""') || '"', 'NA') FOR t IN texts], ';'))
FROM (SELECT ord, cd_ref, [*COLUMNS(* EXCLUDE (ord, cd_ref))] AS texts FROM bdc)
