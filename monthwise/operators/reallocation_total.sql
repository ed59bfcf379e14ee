-- uses: efficiency_group_stats
-- Yearly consultants against those needed at the mean efficiency.
SELECT site_code, year, sum_consultants AS current, mean_efficiency AS target,
       CASE WHEN mean_efficiency > 0 THEN sum_consultations / mean_efficiency ELSE 0.0 END AS optimal,
       CASE WHEN mean_efficiency > 0 THEN sum_consultations / mean_efficiency ELSE 0.0 END - sum_consultants AS change
FROM efficiency_group_stats
