-- uses: monthly_efficiency, site_regions
-- Ten facilities with the highest pooled efficiency per region and year.
SELECT region, year, CAST(rank AS INTEGER) AS rank, site_code, pooled_efficiency, months
FROM (
    SELECT *, row_number() OVER (PARTITION BY region, year ORDER BY pooled_efficiency DESC, site_code) AS rank
    FROM (
        SELECT r.region, e.year, e.site_code, sum(e.consultations) / sum(e.consultants) AS pooled_efficiency,
               count(*) AS months
        FROM monthly_efficiency e LEFT JOIN site_regions r USING (site_code)
        WHERE e.efficiency IS NOT NULL
        GROUP BY r.region, e.year, e.site_code
        HAVING sum(e.consultants) <> 0
    )
)
WHERE rank <= 10
