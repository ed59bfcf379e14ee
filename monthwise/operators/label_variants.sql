-- uses: labelled_rows
-- Labels written differently that agree after NFC, lower-casing and white-space folding.
SELECT normalized_label, variant, rows, sites
FROM (
    SELECT *, count(*) OVER (PARTITION BY normalized_label) AS k
    FROM (
        SELECT trim(regexp_replace(lower(nfc_normalize(service)), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g')) AS normalized_label,
               service AS variant, count(*) AS rows, count(DISTINCT site_code) AS sites
        FROM labelled_rows
        GROUP BY 1, 2
    )
)
WHERE k >= 2
