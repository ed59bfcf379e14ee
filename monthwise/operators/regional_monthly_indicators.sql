-- uses: monthly_efficiency, site_regions
-- Consultants, consultations and pooled efficiency per region and month.
SELECT r.region, e.date, count(DISTINCT e.site_code) AS sites, sum(e.consultants) AS consultants,
       sum(e.consultations) AS consultations,
       CASE WHEN sum(e.consultants) <> 0 THEN sum(e.consultations) / sum(e.consultants) END AS pooled_efficiency
FROM monthly_efficiency e LEFT JOIN site_regions r USING (site_code)
GROUP BY r.region, e.date
