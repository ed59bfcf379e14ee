-- uses: forecast_ensemble
-- Ensemble forecasts dated at the end of their month.
SELECT site_code, service, step, strftime(last_day(date), '%Y-%m-%d') AS report_date,
       CAST(year(last_day(date)) AS INTEGER) AS year, CAST(month(last_day(date)) AS INTEGER) AS month, yhat AS value
FROM forecast_ensemble
