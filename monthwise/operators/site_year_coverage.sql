-- uses: monthly_facts
-- Months with any service and with each key service per facility-year.
SELECT site_code, year, months_any, months_consultants, months_consultations,
       months_consultants = 12 AND months_consultations = 12 AS complete
FROM (
    SELECT site_code, year,
           CAST(count(DISTINCT month) AS INTEGER) AS months_any,
           CAST(count(DISTINCT CASE WHEN service = 'Nombre de consultants' THEN month END) AS INTEGER) AS months_consultants,
           CAST(count(DISTINCT CASE WHEN service = 'Nombre de consultations' THEN month END) AS INTEGER) AS months_consultations
    FROM monthly_facts GROUP BY site_code, year
)
