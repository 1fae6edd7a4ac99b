SELECT region, regne, group2_inpn,
    count(*) AS assessed,
    count(*) FILTER (category = 'NT') AS near_threatened,
    count(*) FILTER (category IN ('VU', 'EN', 'CR')) AS threatened,
    threatened / assessed AS threatened_share
FROM {{regional_categories}} c JOIN {{accepted_names}} t USING (cd_ref)
GROUP BY region, regne, group2_inpn
