-- uses: monthly_facts
-- Every series on a complete monthly grid, gaps filled with the series mean.
WITH s AS (SELECT site_code, service, min(date) AS a, max(date) AS b, avg(value) AS m FROM monthly_facts GROUP BY 1, 2),
g AS (SELECT s.site_code, s.service, s.m, CAST(unnest(generate_series(s.a, s.b, INTERVAL 1 MONTH)) AS DATE) AS date FROM s)
SELECT g.site_code, g.service, g.date, coalesce(f.value, g.m) AS value, f.value IS NULL AS imputed
FROM g LEFT JOIN monthly_facts f ON f.site_code = g.site_code AND f.service = g.service AND f.date = g.date
