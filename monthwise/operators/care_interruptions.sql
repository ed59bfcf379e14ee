-- uses: repaired_monthly_facts
-- Runs of months without a service that a facility gave before; months that nobody reported or read don't count.
WITH reported AS (SELECT DISTINCT site_code, date FROM repaired_monthly_facts WHERE value > 0),
known AS (
    SELECT site_code, service, date, coalesce(value > 0, FALSE) AS active, value
    FROM (SELECT DISTINCT site_code, service FROM repaired_monthly_facts) JOIN reported USING (site_code)
    LEFT JOIN repaired_monthly_facts USING (site_code, service, date)
    WHERE coalesce(value > 0, FALSE) OR coalesce(unread, 0) = 0
),
counted AS (
    SELECT *, count(*) FILTER (active) OVER (PARTITION BY site_code, service ORDER BY date) AS spell FROM known
),
runs AS (
    SELECT site_code, service, spell, min(date) AS start, max(date) AS last, CAST(count(*) AS INTEGER) AS months
    FROM counted WHERE NOT active AND spell > 0 GROUP BY ALL
)
SELECT site_code, service, start, last, months,
       (SELECT min(date) FROM known k WHERE k.site_code = r.site_code AND k.service = r.service AND active AND date > r.last) AS resumed,
       (SELECT avg(value) FROM known k WHERE k.site_code = r.site_code AND k.service = r.service AND active AND date < r.start) AS usual
FROM runs r
