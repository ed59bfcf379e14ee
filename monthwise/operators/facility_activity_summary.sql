-- uses: monthly_facts, workbook_monthly_facts
-- Years reported, total consultations and deliveries of every registered facility, across both routes.
WITH facts AS (
    SELECT site_code, service, year, value FROM monthly_facts UNION ALL
    SELECT site_code, service, year, value FROM workbook_monthly_facts
),
f AS (
    SELECT site_code, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years,
           sum(value) FILTER (WHERE service = 'Nombre de consultations') AS consultations_total
    FROM facts GROUP BY site_code
),
d AS (SELECT site_code, count(DISTINCT delivery_id) AS deliveries FROM report_uploads GROUP BY site_code)
SELECT r.site_id, r.site_code,
       upper(trim(regexp_replace(
           regexp_replace(regexp_replace(nfc_normalize(r.region), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                          '(?i)^région de ', ''),
           '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'))) AS region,
       f.first_year, f.last_year, CAST(coalesce(f.years, 0) AS BIGINT) AS years, f.consultations_total,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries
FROM facilities r LEFT JOIN f USING (site_code) LEFT JOIN d USING (site_code)
