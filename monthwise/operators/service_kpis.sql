-- uses: first_key_rows
-- Declared total, mean, population deviation and variation of the key services' first lines.
SELECT site_code, year, service, any_value(total) AS total, avg(value) AS mean, stddev_pop(value) AS std_pop,
       CASE WHEN avg(value) > 0 THEN stddev_pop(value) / avg(value) ELSE 0.0 END AS cv,
       CAST(count(*) AS INTEGER) AS months
FROM first_key_rows
GROUP BY site_code, year, service
