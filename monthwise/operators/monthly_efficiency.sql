-- uses: monthly_facts
-- Consultations per consultant of each facility-month with both key services (null when C = 0).
SELECT site_code, year, month, date, c AS consultants, v AS consultations,
       CASE WHEN c <> 0 THEN v / c END AS efficiency,
       CASE WHEN c <> 0 THEN v / c END AS workload
FROM (
    SELECT site_code, year, month, date,
           max(CASE WHEN service = 'Nombre de consultants' THEN value END) AS c,
           max(CASE WHEN service = 'Nombre de consultations' THEN value END) AS v
    FROM monthly_facts
    WHERE service IN ('Nombre de consultants', 'Nombre de consultations')
    GROUP BY site_code, year, month, date
)
WHERE c IS NOT NULL AND v IS NOT NULL
