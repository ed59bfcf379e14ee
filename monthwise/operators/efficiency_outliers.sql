-- uses: monthly_efficiency, efficiency_group_stats
-- Band of each valid month against mean +/- one sample deviation of its facility-year.
SELECT e.site_code, e.year, e.month, e.efficiency, s.mean_efficiency AS mean, s.std_efficiency AS std,
       CASE WHEN s.std_efficiency IS NULL THEN 'normal'
            WHEN e.efficiency > s.mean_efficiency + s.std_efficiency THEN 'high'
            WHEN e.efficiency < s.mean_efficiency - s.std_efficiency THEN 'low'
            ELSE 'normal' END AS band
FROM monthly_efficiency e JOIN efficiency_group_stats s USING (site_code, year)
WHERE e.efficiency IS NOT NULL
