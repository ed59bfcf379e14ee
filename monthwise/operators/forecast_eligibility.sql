-- uses: monthly_facts
-- Which models may run for each series (horizon 6).
SELECT site_code, service, count(*) AS months, min(date) AS first_date, max(date) AS last_date,
       count(*) >= 12 AS eligible, count(*) >= 12 AS trend_seasonal_ok,
       count(*) >= 12 AND count(*) >= 12 AS arima_ok, count(*) >= 12 AND count(*) - 2 >= 4 AS forest_ok
FROM monthly_facts GROUP BY site_code, service
