-- uses: monthly_efficiency, efficiency_group_stats
-- Consultants needed each month at the facility-year mean efficiency.
SELECT e.site_code, e.year, e.month, e.consultants, e.consultations, s.mean_efficiency AS target,
       CASE WHEN s.mean_efficiency > 0 THEN e.consultations / s.mean_efficiency ELSE 0.0 END AS optimal_consultants,
       CASE WHEN s.mean_efficiency > 0 THEN e.consultations / s.mean_efficiency ELSE 0.0 END - e.consultants AS adjustment
FROM monthly_efficiency e JOIN efficiency_group_stats s USING (site_code, year)
WHERE e.efficiency IS NOT NULL
