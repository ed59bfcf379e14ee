-- uses: efficiency_group_stats
-- Mean, sample deviation and coefficient of variation of efficiency per facility-year.
SELECT site_code, year, months, mean_efficiency, std_efficiency,
       CASE WHEN mean_efficiency > 0 AND std_efficiency IS NOT NULL THEN std_efficiency / mean_efficiency END AS cv
FROM efficiency_group_stats
