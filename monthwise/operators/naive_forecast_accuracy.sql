-- uses: monthly_facts
-- Holdout MAPE of the simple forecasts and their ensemble over the last six months of series with 18+ months.
WITH r AS (
    SELECT site_code, service, date, value,
           row_number() OVER (PARTITION BY site_code, service ORDER BY date DESC) AS k,
           count(*) OVER (PARTITION BY site_code, service) AS n
    FROM monthly_facts
),
train AS (
    SELECT site_code, service, date, value,
           row_number() OVER (PARTITION BY site_code, service ORDER BY date DESC) AS k
    FROM r WHERE n >= 18 AND k > 6
),
held AS (SELECT site_code, service, date, value FROM r WHERE n >= 18 AND k <= 6),
g AS (
    SELECT site_code, service, count(*) AS n, max(date) AS last_date,
           avg(value) FILTER (WHERE k <= 12) AS ts, max(value) FILTER (WHERE k = 1) AS ar,
           avg(value) FILTER (WHERE k <= 3) AS fo
    FROM train GROUP BY site_code, service HAVING count(*) >= 12
),
f AS (
    SELECT site_code, service, model, CAST(last_date + to_months(step) AS DATE) AS date, yhat
    FROM (
        SELECT site_code, service, last_date, 'trend_seasonal' AS model, ts AS yhat FROM g UNION ALL
        SELECT site_code, service, last_date, 'arima', CASE WHEN n >= 12 THEN ar END FROM g UNION ALL
        SELECT site_code, service, last_date, 'forest', fo FROM g UNION ALL
        SELECT site_code, service, last_date, 'ensemble',
               (0.4 * ts + coalesce(0.3 * CASE WHEN n >= 12 THEN ar END, 0) + 0.3 * fo)
               / (0.4 + CASE WHEN n >= 12 AND ar IS NOT NULL THEN 0.3 ELSE 0 END + 0.3) FROM g
    ), range(1, 7) t(step)
    WHERE yhat IS NOT NULL
),
m AS (
    SELECT f.site_code, f.service, f.model, 100 * avg(abs(h.value - f.yhat) / abs(h.value)) AS mape, count(*) AS n
    FROM f JOIN held h ON f.site_code = h.site_code AND f.service = h.service AND f.date = h.date
    WHERE h.value <> 0
    GROUP BY f.site_code, f.service, f.model
)
SELECT DISTINCT f.site_code, f.service, f.model, m.mape, CAST(coalesce(m.n, 0) AS BIGINT) AS n
FROM f LEFT JOIN m USING (site_code, service, model)
