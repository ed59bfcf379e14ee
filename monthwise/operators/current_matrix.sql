-- Current, de-duplicated rows of report_matrix, with the report year and the cleaned label.
SELECT * EXCLUDE (rn)
FROM (
    SELECT m.*,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(m.source, '[^/]*$'), '[0-9]{4}'), '') AS INTEGER) AS year,
           NULLIF(regexp_replace(nfc_normalize(m.service),
                                 '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '') AS label,
           row_number() OVER (PARTITION BY m.delivery_id, m.row_idx) AS rn
    FROM report_matrix m
    JOIN (SELECT source, first(delivery_id ORDER BY received_at DESC, delivery_id DESC) AS delivery_id
          FROM report_matrix GROUP BY source) c
      ON m.source = c.source AND m.delivery_id = c.delivery_id
)
WHERE rn = 1
