-- uses: efficiency_group_stats
-- Savings at the 75th-percentile efficiency against the pooled efficiency.
SELECT site_code, year, pooled, target, (target - pooled) / pooled AS potential,
       CASE WHEN (sum_consultants - sum_consultations / target) * 1000 * 12 > 0
            THEN (sum_consultants - sum_consultations / target) * 1000 * 12 END AS annual_savings
FROM (
    SELECT *, sum_consultations / nullif(sum_consultants, 0) AS pooled, p75_efficiency AS target
    FROM efficiency_group_stats
)
WHERE sum_efficiency > 0 AND pooled > 0 AND target > 0
