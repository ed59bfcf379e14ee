-- uses: category_counts
-- Share of each non-empty category (residual included, unmatched left out) per facility-year.
SELECT site_code, year, category, n, n / sum(n) OVER (PARTITION BY site_code, year) AS share
FROM category_counts
WHERE n > 0 AND category <> 'Non classé'
