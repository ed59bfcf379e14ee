-- uses: forecast_ensemble, monthly_facts
-- Forecast at the last step against each series' last observation.
SELECT e.site_code, e.service, e.step, e.yhat AS forecast, l.v AS last_value,
       CASE WHEN l.v <> 0 THEN (e.yhat - l.v) / l.v END AS change
FROM forecast_ensemble e
JOIN (SELECT site_code, service, first(value ORDER BY date DESC) AS v FROM monthly_facts GROUP BY 1, 2) l
  USING (site_code, service)
WHERE e.step = 7
