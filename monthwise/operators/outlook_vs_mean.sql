-- uses: forecast_ensemble, monthly_facts
-- First ensemble step against each series' historical mean.
SELECT e.site_code, e.service, e.yhat AS next_forecast, h.m AS history_mean,
       CASE WHEN h.m <> 0 THEN (e.yhat - h.m) / h.m END AS change
FROM forecast_ensemble e
JOIN (SELECT site_code, service, avg(value) AS m FROM monthly_facts GROUP BY 1, 2) h USING (site_code, service)
WHERE e.step = 1
