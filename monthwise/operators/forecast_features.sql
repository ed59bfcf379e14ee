-- uses: monthly_facts
-- The six forest predictors of every observed month after the first two of its series.
SELECT site_code, service, date, trend, month_sin, month_cos, lag1, lag2, ma3, value
FROM (
    SELECT site_code, service, date, value,
           CAST(row_number() OVER w - 1 AS INTEGER) AS trend,
           sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
           lag(value, 1) OVER w AS lag1, lag(value, 2) OVER w AS lag2,
           avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3
    FROM monthly_facts
    WINDOW w AS (PARTITION BY site_code, service ORDER BY date)
)
WHERE trend >= 2
