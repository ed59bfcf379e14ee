-- uses: labelled_rows, matrix_month_values
-- Declared annual total of each labelled line against the sum of its counted months.
SELECT r.source, r.row_idx, r.label AS service, r.declared, v.computed, CAST(v.months AS INTEGER) AS months,
       r.declared - v.computed AS difference, abs(r.declared - v.computed) < 1e-9 AS matches
FROM (
    SELECT source, delivery_id, row_idx, label,
           CAST(regexp_replace(totaux, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS declared
    FROM labelled_rows
    WHERE regexp_full_match(regexp_replace(totaux, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
) r
JOIN (SELECT delivery_id, row_idx, sum(value) AS computed, count(*) AS months
      FROM matrix_month_values GROUP BY delivery_id, row_idx) v
  ON r.delivery_id = v.delivery_id AND r.row_idx = v.row_idx
