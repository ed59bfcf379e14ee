-- uses: first_key_rows
-- Peak and trough month (earliest on ties) of the key services' first lines.
SELECT site_code, year, service,
       CAST(first(month ORDER BY value DESC, month) AS INTEGER) AS peak_month, max(value) AS peak_value,
       CAST(first(month ORDER BY value, month) AS INTEGER) AS trough_month, min(value) AS trough_value
FROM first_key_rows
GROUP BY site_code, year, service
