-- uses: monthly_facts
-- Annual total of each complete indicator-year against the previous complete year.
WITH y AS (
    SELECT site_code, service, year, sum(value) AS total
    FROM monthly_facts GROUP BY site_code, service, year HAVING count(*) = 12
)
SELECT c.site_code, c.service, c.year, c.total, p.total AS previous_total,
       CASE WHEN p.total <> 0 THEN (c.total - p.total) / p.total END AS change
FROM y c JOIN y p ON c.site_code = p.site_code AND c.service = p.service AND p.year = c.year - 1
