-- uses: workbook_accepted, workbook_targets
-- Declared subtotals of accepted workbook rows that differ from the sum of their months.
WITH m AS (
    SELECT source, row_idx, any_value(service) AS service,
           sum(value) FILTER (WHERE target = 't_janvier') AS m1, sum(value) FILTER (WHERE target = 't_fevrier') AS m2,
           sum(value) FILTER (WHERE target = 't_mars') AS m3, sum(value) FILTER (WHERE target = 't_avril') AS m4,
           sum(value) FILTER (WHERE target = 't_mai') AS m5, sum(value) FILTER (WHERE target = 't_juin') AS m6,
           sum(value) FILTER (WHERE target = 't_juillet') AS m7, sum(value) FILTER (WHERE target = 't_aout') AS m8,
           sum(value) FILTER (WHERE target = 't_septembre') AS m9, sum(value) FILTER (WHERE target = 't_octobre') AS m10,
           sum(value) FILTER (WHERE target = 't_novembre') AS m11, sum(value) FILTER (WHERE target = 't_decembre') AS m12,
           sum(value) FILTER (WHERE target = 't_t1') AS t1, sum(value) FILTER (WHERE target = 't_t2') AS t2,
           sum(value) FILTER (WHERE target = 't_s1') AS s1, sum(value) FILTER (WHERE target = 't_t3') AS t3,
           sum(value) FILTER (WHERE target = 't_t4') AS t4, sum(value) FILTER (WHERE target = 't_totaux') AS tot
    FROM workbook_accepted GROUP BY source, row_idx
),
checks AS (
    SELECT source, row_idx, service, 'T1' AS subtotal, t1 AS declared, m1 + m2 + m3 AS computed FROM m UNION ALL
    SELECT source, row_idx, service, 'T2', t2, m4 + m5 + m6 FROM m UNION ALL
    SELECT source, row_idx, service, 'S1', s1, m1 + m2 + m3 + m4 + m5 + m6 FROM m UNION ALL
    SELECT source, row_idx, service, 'T3', t3, m7 + m8 + m9 FROM m UNION ALL
    SELECT source, row_idx, service, 'T4', t4, m10 + m11 + m12 FROM m UNION ALL
    SELECT source, row_idx, service, 'TOTAUX', tot, m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12 FROM m
)
SELECT c.source, c.row_idx, c.service, c.subtotal, c.declared, c.computed, c.declared - c.computed AS difference
FROM checks c
JOIN workbook_targets t ON t.source = c.source AND t.target = c.subtotal
WHERE abs(c.declared - c.computed) > 1e-9
