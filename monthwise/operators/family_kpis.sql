-- uses: family_monthly_series
-- Total, mean and sample variation of the two key families per facility-year.
SELECT site_code, year, family, sum(value) AS total, avg(value) AS mean,
       CASE WHEN avg(value) <= 0 THEN 0.0 ELSE stddev_samp(value) / avg(value) END AS cv,
       CAST(count(*) AS INTEGER) AS months
FROM family_monthly_series
WHERE family IN ('Nombre de consultants', 'Nombre de consultations')
GROUP BY site_code, year, family
