-- uses: efficiency_group_stats
-- Batch savings at the best month's efficiency, floored at zero.
SELECT site_code, year,
       greatest(0.0, a - b) AS reduction,
       greatest(0.0, (a - b) * 1000) AS monthly_savings,
       greatest(0.0, (a - b) * 1000 * 12) AS annual_savings
FROM (
    SELECT site_code, year,
           CASE WHEN mean_efficiency > 0 THEN sum_consultations / mean_efficiency ELSE 0.0 END AS a,
           CASE WHEN best_efficiency > 0 THEN sum_consultations / best_efficiency ELSE 0.0 END AS b
    FROM efficiency_group_stats
)
