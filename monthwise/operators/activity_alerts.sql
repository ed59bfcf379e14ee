-- uses: national_monthly_facts
-- Months more than one sample deviation away from the same month of all earlier years.
WITH reported AS (
    SELECT * FROM national_monthly_facts
    QUALIFY max(abs(value)) OVER (PARTITION BY site_code, year, month) > 0
)
SELECT *, CASE WHEN value > mean THEN 'high' ELSE 'low' END AS band
FROM (
    SELECT a.site_code, a.service, a.year, a.month, a.value, CAST(count(*) AS INTEGER) AS years,
           avg(b.value) AS mean, stddev_samp(b.value) AS std
    FROM reported a
    JOIN reported b ON a.site_code = b.site_code AND a.service = b.service AND a.month = b.month AND b.year < a.year
    GROUP BY ALL
    HAVING count(*) >= 2
)
WHERE abs(value - mean) - std > 1e-9 * mean
