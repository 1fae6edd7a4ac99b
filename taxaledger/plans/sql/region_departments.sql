SELECT anc_reg AS region,
    coalesce(list(d.dep ORDER BY ord) FILTER (d.dep IS NOT NULL), []) AS departments
FROM dep d
WHERE anc_reg IS NOT NULL
GROUP BY anc_reg
