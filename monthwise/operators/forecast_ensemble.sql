-- uses: stand_in_forecasts
-- Weighted ensemble (0.4, 0.3, 0.3, renormalised) of the simple forecasts, steps 1 to 7.
SELECT site_code, service, CAST(step AS INTEGER) AS step, CAST(last_date + to_months(step) AS DATE) AS date,
       (0.4 * ts + coalesce(0.3 * ar, 0) + 0.3 * fo) / (0.4 + CASE WHEN ar IS NULL THEN 0 ELSE 0.3 END + 0.3) AS yhat,
       CAST(2 + CASE WHEN ar IS NULL THEN 0 ELSE 1 END AS INTEGER) AS models
FROM stand_in_forecasts, range(1, 8) t(step)
