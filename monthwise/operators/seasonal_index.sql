-- uses: monthly_facts
-- Seasonal index of every month of indicator-years with all twelve months.
SELECT site_code, service, year, month, value,
       CASE WHEN m > 0 THEN value / m ELSE 0.0 END AS seasonal_index
FROM (
    SELECT *, count(*) OVER w AS n, avg(value) OVER w AS m
    FROM monthly_facts
    WINDOW w AS (PARTITION BY site_code, service, year)
)
WHERE n = 12
