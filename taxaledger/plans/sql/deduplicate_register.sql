SELECT min(ord) AS ord, * EXCLUDE ord, count(*) AS copies FROM bdc GROUP BY ALL
