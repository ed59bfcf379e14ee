-- Deliveries received more than 90 days after the end of their report year.
WITH d AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(regexp_extract(source, '[^/]*$'), '[0-9]{4}'), '') AS INTEGER) AS year
    FROM (SELECT DISTINCT ON (delivery_id) delivery_id, source, site_code, received_at FROM report_uploads)
)
SELECT delivery_id, source, site_code, year, received_at,
       CAST(floor(epoch_us(received_at - make_timestamp(year + 1, 1, 1, 0, 0, 0)) / 86400000000.0) AS INTEGER) AS days_after,
       EXISTS (SELECT 1 FROM d e WHERE e.source = d.source
               AND (e.received_at < d.received_at OR (e.received_at = d.received_at AND e.delivery_id < d.delivery_id))) AS is_resend
FROM d
WHERE year IS NOT NULL
  AND floor(epoch_us(received_at - make_timestamp(year + 1, 1, 1, 0, 0, 0)) / 86400000000.0) > 90
