-- uses: monthly_facts
-- Dashboard pairing: sums of every label containing 'consultant' / 'consultation', months with C > 0.
SELECT site_code, year, month, date, c AS consultants, v AS consultations, v / c AS efficiency
FROM (
    SELECT site_code, year, month, date,
           sum(CASE WHEN contains(lower(service), 'consultant') THEN value END) AS c,
           sum(CASE WHEN contains(lower(service), 'consultation') THEN value END) AS v,
           bool_or(contains(lower(service), 'consultant')) AS has_c,
           bool_or(contains(lower(service), 'consultation')) AS has_v
    FROM monthly_facts
    GROUP BY site_code, year, month, date
)
WHERE has_c AND has_v AND c > 0
