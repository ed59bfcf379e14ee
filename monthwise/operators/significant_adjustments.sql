-- uses: reallocation_monthly
-- Months whose absolute staffing adjustment is above one consultant.
SELECT site_code, year, month,
       ['JANVIER','FEVRIER','MARS','AVRIL','MAI','JUIN','JUILLET','AOÛT','SEPTEM','OCTOB','NOVEM','DÉCEM'][month] AS month_name,
       adjustment
FROM reallocation_monthly
WHERE abs(adjustment) > 1
