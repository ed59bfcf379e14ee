-- uses: workbook_accepted
-- Row count, declared totals and consultations per consultant of each accepted workbook.
WITH r AS (
    SELECT source, row_idx, service, value AS totaux FROM workbook_accepted WHERE target = 't_totaux'
),
g AS (
    SELECT source, count(*) AS rows, sum(totaux) AS total_declared,
           coalesce(first(totaux ORDER BY row_idx) FILTER (WHERE contains(lower(service), 'nombre de consultants')), 0.0) AS consultants_total,
           coalesce(first(totaux ORDER BY row_idx) FILTER (WHERE contains(lower(service), 'nombre de consultations')), 0.0) AS consultations_total
    FROM r GROUP BY source
)
SELECT *, CASE WHEN consultants_total > 0 THEN consultations_total / consultants_total END AS ratio FROM g
