-- uses: national_monthly_facts
-- Overlaps of the surpluses and the shortfalls of each district, both laid end to end by site_code.
WITH months AS (
    SELECT region, district, year, site_code, month,
           max(value) FILTER (service = 'nombre de consultants') AS c,
           max(value) FILTER (service = 'nombre de consultations') AS v
    FROM national_monthly_facts WHERE district IS NOT NULL GROUP BY ALL
    HAVING c > 0 AND v IS NOT NULL
),
sites AS (
    SELECT region, district, year, site_code,
           sum(c) - sum(v) * sum(sum(c)) OVER g / nullif(sum(sum(v)) OVER g, 0) AS surplus
    FROM months GROUP BY region, district, year, site_code
    WINDOW g AS (PARTITION BY region, district, year)
),
ends AS (
    SELECT *, sum(abs(surplus)) OVER (PARTITION BY region, district, year, surplus > 0 ORDER BY site_code) AS stop
    FROM sites WHERE surplus <> 0
)
SELECT g.region, g.district, g.year, g.site_code AS from_site, r.site_code AS to_site,
       least(g.stop, r.stop) - greatest(g.stop - g.surplus, r.stop + r.surplus) AS amount
FROM ends g JOIN ends r ON g.region IS NOT DISTINCT FROM r.region AND g.district = r.district AND g.year = r.year
WHERE g.surplus > 0 AND r.surplus < 0 AND amount > 0.01
