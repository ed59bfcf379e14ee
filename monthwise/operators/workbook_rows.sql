-- uses: workbook_cells, detect_header_row, detect_label_column, workbook_targets
-- Indicator rows of every workbook with a label column: trimmed label and the target columns' cell texts.
WITH body AS (
    SELECT x.source, x.delivery_id, x.site_code, x.row_idx, x.col_idx, x.text, x.kind,
           l.col_idx AS label_col, t.target
    FROM workbook_cells x
    JOIN detect_header_row h ON x.source = h.source AND x.row_idx > h.header_idx
    JOIN detect_label_column l ON x.source = l.source
    LEFT JOIN workbook_targets t ON x.source = t.source AND x.col_idx = t.col_idx
),
grouped AS (
    SELECT source, delivery_id, site_code, row_idx,
           max(CASE WHEN col_idx = label_col THEN text END) AS lab,
           max(CASE WHEN col_idx = label_col THEN kind END) AS lab_kind,
           max(CASE WHEN target = 'JANVIER' THEN text END) AS t_janvier,
           max(CASE WHEN target = 'FEVRIER' THEN text END) AS t_fevrier,
           max(CASE WHEN target = 'MARS' THEN text END) AS t_mars,
           max(CASE WHEN target = 'T1' THEN text END) AS t_t1,
           max(CASE WHEN target = 'AVRIL' THEN text END) AS t_avril,
           max(CASE WHEN target = 'MAI' THEN text END) AS t_mai,
           max(CASE WHEN target = 'JUIN' THEN text END) AS t_juin,
           max(CASE WHEN target = 'T2' THEN text END) AS t_t2,
           max(CASE WHEN target = 'S1' THEN text END) AS t_s1,
           max(CASE WHEN target = 'JUILLET' THEN text END) AS t_juillet,
           max(CASE WHEN target = 'AOÛT' THEN text END) AS t_aout,
           max(CASE WHEN target = 'SEPTEMBRE' THEN text END) AS t_septembre,
           max(CASE WHEN target = 'T3' THEN text END) AS t_t3,
           max(CASE WHEN target = 'T3 TO' THEN text END) AS t_t3to,
           max(CASE WHEN target = 'OCTOBRE' THEN text END) AS t_octobre,
           max(CASE WHEN target = 'NOVEMBRE' THEN text END) AS t_novembre,
           max(CASE WHEN target = 'DÉCEMBRE' THEN text END) AS t_decembre,
           max(CASE WHEN target = 'T4' THEN text END) AS t_t4,
           max(CASE WHEN target = 'TOTAUX' THEN text END) AS t_totaux
    FROM body GROUP BY source, delivery_id, site_code, row_idx
)
SELECT * EXCLUDE (lab, lab_kind),
       regexp_replace(lab, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS service,
       TRY_CAST(NULLIF(regexp_extract(regexp_extract(source, '[^/]*$'), '[0-9]{4}'), '') AS INTEGER) AS year
FROM grouped
WHERE lab IS NOT NULL
  AND regexp_replace(lab, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') <> ''
  AND upper(regexp_replace(lab, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) <> 'PAGE'
  AND lab_kind <> 'number'
