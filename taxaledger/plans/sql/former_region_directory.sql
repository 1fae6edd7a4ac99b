SELECT region, current_region, departments,
    count(*) FILTER (level = 1) AS own_rows,
    count(*) FILTER (level = 2) AS current_rows,
    count(*) FILTER (level > 2) AS department_rows
FROM (
    SELECT *, list_position([region, current_region] || departments, lb_adm_tr) AS level
    FROM {{current_regions}} r
    JOIN {{region_departments}} d USING (region)
    LEFT JOIN (SELECT lb_adm_tr FROM bdc) b ON lb_adm_tr IS NOT NULL
)
GROUP BY ALL
