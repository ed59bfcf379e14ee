-- uses: current_matrix, monthly_facts, monthly_efficiency, service_kpis
-- Row counts of the five exported datasets of a batch run.
SELECT 'raw' AS dataset, count(*) AS rows FROM current_matrix
UNION ALL SELECT 'monthly', count(*) FROM monthly_facts
UNION ALL SELECT 'forecasts', 6 * count(*) FROM (SELECT site_code, service FROM monthly_facts GROUP BY 1, 2 HAVING count(*) >= 12)
UNION ALL SELECT 'efficiency', count(*) FROM monthly_efficiency
UNION ALL SELECT 'kpis', count(*) FROM service_kpis
