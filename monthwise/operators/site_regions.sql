-- Normalised region of every facility code.
SELECT site_code,
       min(upper(trim(regexp_replace(
           regexp_replace(regexp_replace(nfc_normalize(region), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                          '(?i)^région de ', ''),
           '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')))) AS region
FROM facilities
GROUP BY site_code
