-- Monthly values each re-sent CSV report changed, added or removed against the delivery it replaced.
WITH rows AS (
    SELECT * FROM (
        SELECT *, NULLIF(regexp_replace(nfc_normalize(service), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '') AS label,
               row_number() OVER (PARTITION BY delivery_id, row_idx) AS rn
        FROM report_matrix
    ) WHERE rn = 1 AND label IS NOT NULL
),
cells AS (
    SELECT source, delivery_id, label AS service, CAST(substr(mname, 2) AS INTEGER) AS month,
           regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS t
    FROM (UNPIVOT (
        SELECT source, delivery_id, label,
               janvier AS m1, fevrier AS m2, mars AS m3, avril AS m4, mai AS m5, juin AS m6,
               juillet AS m7, aout AS m8, coalesce(septem, septembre) AS m9,
               coalesce(octob, octobre) AS m10, coalesce(novem, novembre) AS m11,
               coalesce(decem, decembre) AS m12
        FROM rows
    ) ON m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12 INTO NAME mname VALUE text)
),
vals AS (
    SELECT source, delivery_id, service, month, sum(CAST(t AS DOUBLE)) AS value
    FROM cells WHERE regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')
    GROUP BY source, delivery_id, service, month
),
dels AS (SELECT DISTINCT source, delivery_id, received_at FROM report_matrix),
pairs AS (
    SELECT * FROM (
        SELECT source, delivery_id,
               lag(delivery_id) OVER (PARTITION BY source ORDER BY received_at, delivery_id) AS previous_delivery_id
        FROM dels
    ) WHERE previous_delivery_id IS NOT NULL
),
cur AS (SELECT p.source, p.previous_delivery_id, p.delivery_id, v.service, v.month, v.value
        FROM pairs p JOIN vals v ON v.source = p.source AND v.delivery_id = p.delivery_id),
prev AS (SELECT p.source, p.previous_delivery_id, p.delivery_id, v.service, v.month, v.value AS previous_value
         FROM pairs p JOIN vals v ON v.source = p.source AND v.delivery_id = p.previous_delivery_id)
SELECT coalesce(c.source, q.source) AS source,
       coalesce(c.previous_delivery_id, q.previous_delivery_id) AS previous_delivery_id,
       coalesce(c.delivery_id, q.delivery_id) AS delivery_id,
       coalesce(c.service, q.service) AS service,
       CAST(coalesce(c.month, q.month) AS INTEGER) AS month,
       q.previous_value, c.value
FROM cur c FULL OUTER JOIN prev q
  ON c.source = q.source AND c.delivery_id = q.delivery_id AND c.previous_delivery_id = q.previous_delivery_id
 AND c.service = q.service AND c.month = q.month
WHERE c.value IS DISTINCT FROM q.previous_value
