-- uses: national_monthly_facts, facility_register
-- Every district and year: facilities, how many report, workload and population reached.
WITH yearly AS (
    SELECT site_code, year, max(value) > 0 AS reports,
           sum(value) FILTER (service = 'nombre de consultants') AS c,
           sum(value) FILTER (service = 'nombre de consultations') AS v
    FROM national_monthly_facts GROUP BY ALL
)
SELECT region, district, year, facilities, reporting, consultants, consultations,
       consultations / nullif(consultants, 0) AS efficiency, population, attended / population AS attendance
FROM (
    SELECT r.region, r.district, n.year, count(*) AS facilities, count(*) FILTER (reports) AS reporting,
           coalesce(sum(c), 0) AS consultants, coalesce(sum(v), 0) AS consultations,
           CAST(sum(catchment_pop) FILTER (reports AND catchment_pop > 0) AS BIGINT) AS population,
           coalesce(sum(v) FILTER (reports AND catchment_pop > 0), 0) AS attended
    FROM facility_register r
    CROSS JOIN (SELECT DISTINCT year FROM national_monthly_facts) n
    LEFT JOIN yearly y ON y.site_code = r.site_code AND y.year = n.year
    GROUP BY ALL
)
