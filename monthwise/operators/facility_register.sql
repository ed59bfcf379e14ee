-- One row per facility code, that of the smallest site_id, with region and district in one spelling.
SELECT site_code,
       upper(regexp_replace(regexp_replace(regexp_replace(nfc_normalize(region), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                            '(?i)^région de ', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS region,
       upper(regexp_replace(nfc_normalize(district), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS district,
       catchment_pop
FROM facilities
QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY site_id) = 1
