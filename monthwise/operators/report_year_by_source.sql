-- Report year of every delivered file, from its file name only.
SELECT source, regexp_extract(source, '[^/]*$') AS file_name,
       TRY_CAST(NULLIF(regexp_extract(regexp_extract(source, '[^/]*$'), '[0-9]{4}'), '') AS INTEGER) AS year
FROM (SELECT DISTINCT source FROM report_uploads)
