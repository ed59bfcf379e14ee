-- uses: labelled_rows
-- Month cells (either spelling) of labelled current lines that are not plain numbers.
SELECT source, delivery_id, row_idx, column_name, text
FROM (UNPIVOT (
    SELECT source, delivery_id, row_idx, janvier, fevrier, mars, avril, mai, juin, juillet, aout,
           septem, octob, novem, decem, septembre, octobre, novembre, decembre
    FROM labelled_rows
) ON janvier, fevrier, mars, avril, mai, juin, juillet, aout, septem, octob, novem, decem,
     septembre, octobre, novembre, decembre INTO NAME column_name VALUE text)
WHERE text IS NOT NULL
  AND regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') <> ''
  AND NOT regexp_full_match(regexp_replace(text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
