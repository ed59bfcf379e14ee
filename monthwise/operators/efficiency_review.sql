-- uses: monthly_efficiency, efficiency_outliers, reallocation_monthly
-- Each valid month with its one-deviation band and staffing adjustment.
SELECT e.site_code, e.date, e.consultants, e.consultations, e.efficiency, o.band, r.adjustment
FROM monthly_efficiency e
JOIN efficiency_outliers o USING (site_code, year, month)
JOIN reallocation_monthly r USING (site_code, year, month)
