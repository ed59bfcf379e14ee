-- uses: matrix_month_values
-- Monthly fact table of the CSV route: one summed value per facility, indicator, year and month.
SELECT site_code, service, year, month,
       make_date(year, month, 1) AS date,
       ['JANVIER','FEVRIER','MARS','AVRIL','MAI','JUIN','JUILLET','AOÛT','SEPTEM','OCTOB','NOVEM','DÉCEM'][month] AS month_name,
       'T' || CAST((month - 1) // 3 + 1 AS VARCHAR) AS quarter,
       CASE WHEN month <= 6 THEN 'S1' ELSE 'S2' END AS semester,
       sum(value) AS value
FROM matrix_month_values
WHERE year IS NOT NULL
GROUP BY site_code, service, year, month
