-- uses: monthly_facts
-- Quarter, half-year and annual sums of each indicator-year.
SELECT site_code, service, year, period, sum(value) AS value, CAST(count(*) AS INTEGER) AS months
FROM (
    SELECT site_code, service, year, quarter AS period, value FROM monthly_facts UNION ALL
    SELECT site_code, service, year, semester, value FROM monthly_facts UNION ALL
    SELECT site_code, service, year, 'TOTAUX', value FROM monthly_facts
)
GROUP BY site_code, service, year, period
