-- uses: monthly_facts
-- Monthly sum of the indicators whose label contains each family pattern, ignoring case.
SELECT f.site_code, p.family, f.year, f.month, f.date, sum(f.value) AS value
FROM monthly_facts f
JOIN (VALUES ('Nombre de consultants'), ('Nombre de consultations'), ('Nombre de consultants <5 ans')) p(family)
  ON contains(lower(f.service), lower(p.family))
GROUP BY f.site_code, p.family, f.year, f.month, f.date
