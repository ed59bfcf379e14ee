-- uses: efficiency_group_stats
-- Dashboard savings: actual consultants minus those needed at the best efficiency.
SELECT site_code, year,
       sum_consultants - sum_consultations / best_efficiency AS reduction,
       (sum_consultants - sum_consultations / best_efficiency) * 1000 * 12 AS annual_savings
FROM efficiency_group_stats
WHERE mean_efficiency > 0 AND best_efficiency > 0
