-- uses: monthly_efficiency
-- Per facility-year statistics over the valid months (non-null efficiency).
SELECT site_code, year, count(*) AS months, avg(efficiency) AS mean_efficiency,
       stddev_samp(efficiency) AS std_efficiency, max(efficiency) AS best_efficiency,
       sum(efficiency) AS sum_efficiency, sum(consultants) AS sum_consultants,
       sum(consultations) AS sum_consultations,
       quantile_cont(efficiency, 0.75) AS p75_efficiency
FROM monthly_efficiency
WHERE efficiency IS NOT NULL
GROUP BY site_code, year
