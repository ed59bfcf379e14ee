-- uses: current_matrix
-- First five lines of every current CSV report.
SELECT source, CAST(position AS INTEGER) AS position, row_idx, service
FROM (SELECT source, row_idx, service, row_number() OVER (PARTITION BY source ORDER BY row_idx) AS position
      FROM current_matrix)
WHERE position <= 5
