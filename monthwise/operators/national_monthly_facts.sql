-- uses: monthly_facts, workbook_monthly_facts, facility_register
-- Monthly facts of both report formats, spellings of a label merged.
SELECT region, district, site_code, service, year, month, make_date(year, month, 1) AS date, sum(value) AS value
FROM (
    SELECT site_code, year, month, value,
           trim(regexp_replace(lower(nfc_normalize(service)), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g')) AS service
    FROM (SELECT * FROM monthly_facts UNION ALL SELECT * FROM workbook_monthly_facts)
    WHERE year IS NOT NULL
) LEFT JOIN facility_register USING (site_code)
WHERE service <> ''
GROUP BY ALL
