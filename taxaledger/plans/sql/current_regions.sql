SELECT anc_reg AS region, first(reg ORDER BY ord) AS current_region
FROM dep
WHERE anc_reg IS NOT NULL
GROUP BY anc_reg
