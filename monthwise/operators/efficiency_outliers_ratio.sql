-- uses: monthly_efficiency, efficiency_group_stats
-- Band of each valid month against 1.1 and 0.9 times the facility-year mean.
SELECT e.site_code, e.year, e.month, e.efficiency, s.mean_efficiency AS mean,
       CASE WHEN e.efficiency > 1.1 * s.mean_efficiency THEN 'high'
            WHEN e.efficiency < 0.9 * s.mean_efficiency THEN 'low'
            ELSE 'normal' END AS band
FROM monthly_efficiency e JOIN efficiency_group_stats s USING (site_code, year)
WHERE e.efficiency IS NOT NULL
