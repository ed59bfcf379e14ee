-- uses: workbook_rows, detect_label_column
-- Key services each workbook's kept labels mention (ignoring case), and whether the file is valid.
WITH keys(key_service) AS (VALUES
    ('Nombre de consultants'), ('Nombre de consultations'), ('Nombre de consultants <5 ans'),
    ('Nombre de consultants >5 ans'), ('Nombre de conslutations <5 ans'), ('Nombre de conslutations >5 ans')
),
found AS (
    SELECT l.source, k.key_service,
           coalesce(bool_or(contains(lower(r.service), lower(k.key_service))), false) AS found
    FROM detect_label_column l CROSS JOIN keys k
    LEFT JOIN workbook_rows r ON r.source = l.source
    GROUP BY l.source, k.key_service
)
SELECT source, key_service, found, bool_or(found) OVER (PARTITION BY source) AS valid FROM found
