-- uses: promote_header
-- Column filling each standard column: leftmost header matching an alias; the last present alias wins.
WITH aliases(alias, target, alias_order) AS (VALUES
    ('JANVIER', 'JANVIER', 0), ('FEVRIER', 'FEVRIER', 1), ('MARS', 'MARS', 2), ('T1', 'T1', 3),
    ('AVRIL', 'AVRIL', 4), ('MAI', 'MAI', 5), ('JUIN', 'JUIN', 6), ('T2', 'T2', 7), ('S1', 'S1', 8),
    ('JUILLET', 'JUILLET', 9), ('AOÛT', 'AOÛT', 10), ('SEPTEM', 'SEPTEMBRE', 11), ('SEPTEMBRE', 'SEPTEMBRE', 12),
    ('T3', 'T3', 13), ('T3 TO', 'T3 TO', 14), ('T3.1', 'T3 TO', 15), ('T3_2', 'T3 TO', 16),
    ('OCTOB', 'OCTOBRE', 17), ('OCTOBRE', 'OCTOBRE', 18), ('NOVEM', 'NOVEMBRE', 19), ('NOVEMBRE', 'NOVEMBRE', 20),
    ('DÉCEM', 'DÉCEMBRE', 21), ('DÉCEMBRE', 'DÉCEMBRE', 22), ('T4', 'T4', 23), ('TOTAUX', 'TOTAUX', 24)
),
hits AS (
    SELECT n.source, a.target, a.alias_order, min(n.col_idx) AS col_idx
    FROM promote_header n
    JOIN aliases a ON upper(regexp_replace(n.column_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) = a.alias
    GROUP BY n.source, a.target, a.alias_order
)
SELECT source, target, first(col_idx ORDER BY alias_order DESC) AS col_idx
FROM hits GROUP BY source, target
