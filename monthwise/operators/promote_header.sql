-- uses: workbook_cells, detect_header_row
-- Column names of every current workbook from its header row, blank ones 'Unnamed: <i>', repeats numbered.
WITH cols AS (
    SELECT source, CAST(unnest(range(0, max(col_idx) + 1)) AS INTEGER) AS col_idx
    FROM workbook_cells GROUP BY source
),
named AS (
    SELECT c.source, c.col_idx,
           CASE WHEN w.text IS NULL OR w.text = '' THEN 'Unnamed: ' || CAST(c.col_idx AS VARCHAR) ELSE w.text END AS name
    FROM cols c
    LEFT JOIN (SELECT x.source, x.col_idx, x.text FROM workbook_cells x
               JOIN detect_header_row h ON x.source = h.source AND x.row_idx = h.header_idx) w
      ON c.source = w.source AND c.col_idx = w.col_idx
)
SELECT source, col_idx,
       CASE WHEN k = 0 THEN name ELSE name || '.' || CAST(k AS VARCHAR) END AS column_name
FROM (SELECT *, row_number() OVER (PARTITION BY source, name ORDER BY col_idx) - 1 AS k FROM named)
