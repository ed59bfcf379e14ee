-- uses: current_matrix, workbook_rows, key_service_coverage
-- Monthly facts of both formats: months missing beside a quarter total are recovered, others stay unknown.
WITH texts AS (
    SELECT site_code, service, year, '[+-]?[0-9]+(\.[0-9]+)?' AS number, [t1, t2, t3, t4] AS quarters,
           [janvier, fevrier, mars, avril, mai, juin, juillet, aout, coalesce(septem, septembre), coalesce(octob, octobre),
            coalesce(novem, novembre), coalesce(decem, decembre)] AS months
    FROM current_matrix WHERE label IS NOT NULL
    UNION ALL
    SELECT site_code, service, year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?',
           list_transform([t_t1, t_t2, t_t3, t_t4], lambda t: regexp_replace(t, '[, ]', '', 'g')),
           list_transform([t_janvier, t_fevrier, t_mars, t_avril, t_mai, t_juin, t_juillet, t_aout, t_septembre, t_octobre, t_novembre,
                           t_decembre], lambda t: regexp_replace(t, '[, ]', '', 'g'))
    FROM workbook_rows WHERE source IN (SELECT source FROM key_service_coverage WHERE valid)
),
cells AS (
    SELECT row_number() OVER () AS line, site_code, year, number, months, quarters,
           trim(regexp_replace(lower(nfc_normalize(service)), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g')) AS service
    FROM texts WHERE year IS NOT NULL
),
texts_by_month AS (
    SELECT line, site_code, service, year, number, unnest(range(1, 13)) AS month, unnest(months) AS text,
           unnest(list_transform(range(12), lambda i: quarters[i // 3 + 1])) AS total
    FROM cells WHERE service <> ''
),
numbers AS (
    SELECT * EXCLUDE (text, total, number),
           CASE WHEN regexp_full_match(t, number) THEN TRY_CAST(t AS DOUBLE) END AS read,
           CASE WHEN regexp_full_match(q, number) THEN TRY_CAST(q AS DOUBLE) END AS total
    FROM (SELECT *, regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS t,
                 regexp_replace(total, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS q FROM texts_by_month)
),
quarter_sums AS (
    SELECT *, count(read) OVER (PARTITION BY line) AS line_read,
           count(read) OVER (PARTITION BY line, (month - 1) // 3) AS quarter_read,
           sum(read) OVER (PARTITION BY line, (month - 1) // 3) AS quarter_sum
    FROM numbers
),
found AS (
    SELECT *, CASE WHEN read IS NULL AND quarter_read = 2 AND round(total - quarter_sum, 6) >= 0 THEN round(total - quarter_sum, 6) END AS found
    FROM quarter_sums WHERE line_read > 0
)
SELECT site_code, service, year, CAST(month AS INTEGER) AS month, make_date(year, CAST(month AS INTEGER), 1) AS date,
       sum(coalesce(read, found)) AS value, coalesce(sum(found), 0.0) AS recovered,
       count(*) FILTER (read IS NULL AND found IS NULL) AS unread
FROM found GROUP BY site_code, service, year, month
