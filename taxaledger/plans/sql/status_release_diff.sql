WITH statuses AS (
    SELECT is_new, {cd_ref: cd_ref, lb_type_statut: lb_type_statut, lb_adm_tr: lb_adm_tr} AS status,
        coalesce(list_sort(list(DISTINCT code_statut) FILTER (code_statut <> '')), []) AS codes,
        coalesce(list_sort(list(DISTINCT rq_statut) FILTER (rq_statut <> '')), []) AS remarks,
        coalesce(array_to_string(codes, ', '), '') AS text,
        count(*) AS n
    FROM (SELECT false AS is_new, * FROM bdc_prev UNION ALL SELECT true, * FROM bdc)
    GROUP BY is_new, cd_ref, lb_type_statut, lb_adm_tr
)
SELECT unnest(status),
    CASE
        WHEN o.n IS NULL THEN 'added'
        WHEN c.n IS NULL THEN 'withdrawn'
        WHEN o.codes <> c.codes THEN 'code_changed'
        WHEN o.remarks <> c.remarks THEN 'remark_changed'
    END AS change,
    o.text AS old_codes, c.text AS new_codes,
    coalesce(o.n, 0) AS old_rows, coalesce(c.n, 0) AS new_rows
FROM (SELECT * FROM statuses WHERE NOT is_new) o
FULL JOIN (SELECT * FROM statuses WHERE is_new) c USING (status)
WHERE change IS NOT NULL
