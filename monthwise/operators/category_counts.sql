-- uses: labelled_rows
-- Lines per facility-year in each of seven overlapping categories, residual and unmatched.
WITH flags AS (
    SELECT site_code, year,
           contains(t, 'consultation') AS c1,
           contains(t, 'consultant') AS c2,
           contains(t, 'vaccin') AS c3,
           contains(t, 'paludisme') OR contains(t, 'diarrhée') OR contains(t, 'toux') OR contains(t, 'fièvre') OR contains(t, 'ira') AS c4,
           contains(t, '<5 ans') OR contains(t, '>5 ans') OR contains(t, 'femme') OR contains(t, 'homme') AS c5,
           contains(t, 'cpn') OR contains(t, 'prénatale') OR contains(t, 'grossesse') AS c6,
           contains(t, 'pansement') OR contains(t, 'injection') OR contains(t, 'perfusion') OR contains(t, 'chirurgie') AS c7
    FROM (SELECT site_code, year, lower(label) AS t FROM labelled_rows)
),
g AS (
    SELECT site_code, year, count(*) AS r,
           count_if(c1) AS n1, count_if(c2) AS n2, count_if(c3) AS n3, count_if(c4) AS n4,
           count_if(c5) AS n5, count_if(c6) AS n6, count_if(c7) AS n7,
           count_if(NOT (c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7)) AS n0
    FROM flags GROUP BY site_code, year
)
SELECT site_code, year, category, CAST(n AS BIGINT) AS n FROM (
    SELECT site_code, year, 'Consultations' AS category, n1 AS n FROM g UNION ALL
    SELECT site_code, year, 'Consultants', n2 FROM g UNION ALL
    SELECT site_code, year, 'Vaccinations', n3 FROM g UNION ALL
    SELECT site_code, year, 'Pathologies', n4 FROM g UNION ALL
    SELECT site_code, year, 'Démographie', n5 FROM g UNION ALL
    SELECT site_code, year, 'Prénatal', n6 FROM g UNION ALL
    SELECT site_code, year, 'Traitements', n7 FROM g UNION ALL
    SELECT site_code, year, 'Autre', r - (n1 + n2 + n3 + n4 + n5 + n6 + n7) FROM g UNION ALL
    SELECT site_code, year, 'Non classé', n0 FROM g
)
