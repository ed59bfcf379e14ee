-- uses: workbook_accepted
-- Monthly facts of the workbook route: twelve months per accepted row, summed across files.
WITH months(target, month) AS (VALUES
    ('t_janvier', 1), ('t_fevrier', 2), ('t_mars', 3), ('t_avril', 4), ('t_mai', 5), ('t_juin', 6),
    ('t_juillet', 7), ('t_aout', 8), ('t_septembre', 9), ('t_octobre', 10), ('t_novembre', 11), ('t_decembre', 12)
)
SELECT site_code, service, year, month, make_date(year, month, 1) AS date,
       ['JANVIER','FEVRIER','MARS','AVRIL','MAI','JUIN','JUILLET','AOÛT','SEPTEM','OCTOB','NOVEM','DÉCEM'][month] AS month_name,
       'T' || CAST((month - 1) // 3 + 1 AS VARCHAR) AS quarter,
       CASE WHEN month <= 6 THEN 'S1' ELSE 'S2' END AS semester,
       sum(value) AS value
FROM workbook_accepted a JOIN months USING (target)
GROUP BY site_code, service, year, month
