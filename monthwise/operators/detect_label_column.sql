-- uses: workbook_cells, detect_header_row, promote_header
-- Label column of every current workbook by the three fallback rules.
WITH body AS (
    SELECT x.source, x.col_idx, x.text, x.kind,
           row_number() OVER (PARTITION BY x.source, x.col_idx ORDER BY x.row_idx) AS rn
    FROM workbook_cells x JOIN detect_header_row h ON x.source = h.source AND x.row_idx > h.header_idx
    WHERE x.text IS NOT NULL AND x.text <> ''
),
per_col AS (
    SELECT source, col_idx,
           count_if(kind = 'text' AND regexp_matches(text, '[a-zA-Z]') AND rn <= 10) AS l10,
           count_if(kind = 'text' AND regexp_matches(text, '[a-zA-Z]') AND rn <= 20) AS l20,
           count_if(kind <> 'number' AND rn <= 5) AS nn5
    FROM body GROUP BY source, col_idx
),
cols AS (
    SELECT n.source, n.col_idx, n.column_name, coalesce(p.l10, 0) AS l10, coalesce(p.l20, 0) AS l20,
           coalesce(p.nn5, 0) AS nn5,
           upper(regexp_replace(n.column_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) <> 'PAGE' AS ok
    FROM promote_header n LEFT JOIN per_col p ON n.source = p.source AND n.col_idx = p.col_idx
),
per_source AS (
    SELECT source,
           min(CASE WHEN column_name = 'Unnamed: 1' AND l10 > 0 THEN col_idx END) AS r1,
           max(CASE WHEN ok THEN l20 END) AS m2,
           first(col_idx ORDER BY l20 DESC, col_idx) FILTER (WHERE ok) AS r2,
           min(CASE WHEN ok AND nn5 > 0 THEN col_idx END) AS r3
    FROM cols GROUP BY source
),
picked AS (
    SELECT source,
           CASE WHEN r1 IS NOT NULL THEN r1 WHEN m2 >= 1 THEN r2 WHEN r3 IS NOT NULL THEN r3 END AS col_idx,
           CASE WHEN r1 IS NOT NULL THEN 1 WHEN m2 >= 1 THEN 2 WHEN r3 IS NOT NULL THEN 3 END AS rule
    FROM per_source
)
SELECT p.source, CAST(p.col_idx AS INTEGER) AS col_idx, n.column_name, CAST(p.rule AS INTEGER) AS rule
FROM picked p JOIN promote_header n ON p.source = n.source AND p.col_idx = n.col_idx
WHERE p.rule IS NOT NULL
