-- uses: labelled_rows
-- Counted months of the first line (smallest source, row_idx) of each key service per facility-year.
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site_code, year, label ORDER BY source, row_idx) AS k
        FROM labelled_rows
        WHERE label IN ('Nombre de consultants', 'Nombre de consultations')
    ) WHERE k = 1
),
cells AS (
    SELECT site_code, year, label AS service, totaux, CAST(substr(mname, 2) AS INTEGER) AS month, text
    FROM (UNPIVOT (
        SELECT site_code, year, label, totaux,
               janvier AS m1, fevrier AS m2, mars AS m3, avril AS m4, mai AS m5, juin AS m6,
               juillet AS m7, aout AS m8, coalesce(septem, septembre) AS m9,
               coalesce(octob, octobre) AS m10, coalesce(novem, novembre) AS m11,
               coalesce(decem, decembre) AS m12
        FROM firsts
    ) ON m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12 INTO NAME mname VALUE text)
)
SELECT site_code, year, service, month,
       CASE WHEN regexp_full_match(regexp_replace(totaux, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(totaux, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS total,
       CAST(regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS value
FROM cells
WHERE regexp_full_match(regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
