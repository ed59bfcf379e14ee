-- uses: current_matrix
-- Counted month cells of labelled current matrix rows: the short column, else the full one.
SELECT source, delivery_id, row_idx, site_code, year, label AS service, month,
       CAST(regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS value
FROM (
    SELECT source, delivery_id, row_idx, site_code, year, label,
           CAST(substr(mname, 2) AS INTEGER) AS month, text
    FROM (UNPIVOT (
        SELECT source, delivery_id, row_idx, site_code, year, label,
               janvier AS m1, fevrier AS m2, mars AS m3, avril AS m4, mai AS m5, juin AS m6,
               juillet AS m7, aout AS m8, coalesce(septem, septembre) AS m9,
               coalesce(octob, octobre) AS m10, coalesce(novem, novembre) AS m11,
               coalesce(decem, decembre) AS m12
        FROM current_matrix WHERE label IS NOT NULL
    ) ON m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12 INTO NAME mname VALUE text)
)
WHERE regexp_full_match(regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                        '[+-]?[0-9]+(\.[0-9]+)?')
