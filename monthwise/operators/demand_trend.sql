-- uses: monthly_facts
-- Monthly series of every consultant or consultation indicator with the English month name.
SELECT site_code, service, date, strftime(date, '%B') AS month_label, value
FROM monthly_facts
WHERE contains(lower(service), 'consultant') OR contains(lower(service), 'consultation')
