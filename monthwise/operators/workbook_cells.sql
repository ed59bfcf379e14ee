-- Cells of each workbook file's current delivery (latest notice in the upload log), loaded-twice cells once.
SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.delivery_id, c.row_idx, c.col_idx ORDER BY c.cell_id) AS rn
    FROM report_cells c
    JOIN (SELECT source, first(delivery_id ORDER BY received_at DESC, delivery_id DESC) AS delivery_id
          FROM report_uploads WHERE file_format = 'xlsx' GROUP BY source) u
      ON c.source = u.source AND c.delivery_id = u.delivery_id
) WHERE rn = 1
