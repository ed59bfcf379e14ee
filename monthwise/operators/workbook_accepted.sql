-- uses: workbook_rows, key_service_coverage
-- Accepted workbook rows in long form: one parsed value per standard column (absent or unparsable reads 0.0).
SELECT source, delivery_id, site_code, year, row_idx, service, target,
       coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(c AS DOUBLE) END, 0.0) AS value
FROM (
    SELECT *, regexp_replace(regexp_replace(v, '[, ]', '', 'g'),
                             '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS c
    FROM (
        SELECT * FROM workbook_rows
        WHERE year IS NOT NULL AND source IN (SELECT source FROM key_service_coverage WHERE valid)
    ) UNPIVOT INCLUDE NULLS (v FOR target IN (t_janvier, t_fevrier, t_mars, t_t1, t_avril, t_mai, t_juin, t_t2, t_s1,
                                              t_juillet, t_aout, t_septembre, t_t3, t_t3to, t_octobre, t_novembre,
                                              t_decembre, t_t4, t_totaux))
)
