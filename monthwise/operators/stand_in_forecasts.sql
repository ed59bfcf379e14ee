-- uses: monthly_facts
-- Simple forecasts per series (horizon 7): mean of last 12, last value (when months >= 14), mean of last 3.
WITH r AS (
    SELECT site_code, service, date, value,
           row_number() OVER (PARTITION BY site_code, service ORDER BY date DESC) AS k
    FROM monthly_facts
),
g AS (
    SELECT site_code, service, count(*) AS n, max(date) AS last_date,
           avg(value) FILTER (WHERE k <= 12) AS ts, max(value) FILTER (WHERE k = 1) AS ar,
           avg(value) FILTER (WHERE k <= 3) AS fo
    FROM r GROUP BY site_code, service HAVING count(*) >= 12
)
SELECT site_code, service, last_date, n, ts, CASE WHEN n >= 14 THEN ar END AS ar, fo FROM g
