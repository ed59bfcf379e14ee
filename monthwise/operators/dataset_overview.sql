-- uses: current_matrix, monthly_facts
-- Files, lines, labelled lines, distinct labels and monthly records per facility-year.
SELECT g.site_code, g.year, g.sources, g.rows, g.labelled_rows, g.distinct_services,
       CAST(coalesce(r.n, 0) AS BIGINT) AS monthly_records
FROM (
    SELECT site_code, year, count(DISTINCT source) AS sources, count(*) AS rows,
           count(label) AS labelled_rows, count(DISTINCT label) AS distinct_services
    FROM current_matrix GROUP BY site_code, year
) g
LEFT JOIN (SELECT site_code, year, count(*) AS n FROM monthly_facts GROUP BY site_code, year) r
  ON g.site_code = r.site_code AND g.year IS NOT DISTINCT FROM r.year
