-- Current delivery, number of deliveries and readability of every delivered file.
WITH d AS (SELECT DISTINCT ON (delivery_id) source, delivery_id, received_at, site_code, file_format FROM report_uploads),
g AS (
    SELECT source,
           first(delivery_id ORDER BY received_at DESC, delivery_id DESC) AS current_delivery_id,
           first(received_at ORDER BY received_at DESC, delivery_id DESC) AS received_at,
           first(site_code ORDER BY received_at DESC, delivery_id DESC) AS site_code,
           first(file_format ORDER BY received_at DESC, delivery_id DESC) AS file_format,
           count(DISTINCT delivery_id) AS deliveries
    FROM d GROUP BY source
)
SELECT source, site_code, file_format, current_delivery_id, received_at, deliveries, deliveries - 1 AS superseded,
       current_delivery_id IN (SELECT delivery_id FROM report_cells UNION SELECT delivery_id FROM report_matrix) AS readable
FROM g
