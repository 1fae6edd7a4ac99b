SELECT region,
    row_number() OVER (
        PARTITION BY region ORDER BY threatened DESC, critical DESC, famille
    )::INTEGER AS position,
    famille, threatened, critical
FROM (
    SELECT region, famille,
        count(DISTINCT cd_ref) AS threatened,
        count(DISTINCT cd_ref) FILTER (code_statut = 'CR') AS critical
    FROM {{local_statuses}} s JOIN {{accepted_names}} t USING (cd_ref)
    WHERE lb_type_statut = 'Liste rouge régionale' AND code_statut IN ('VU', 'EN', 'CR')
        AND famille <> ''
    GROUP BY ALL
)
QUALIFY position <= 10
