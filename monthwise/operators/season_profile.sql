-- uses: seasonal_index
-- High and low season months (full French names) and amplitude per complete indicator-year.
SELECT site_code, service, year,
       coalesce(list(['JANVIER','FEVRIER','MARS','AVRIL','MAI','JUIN','JUILLET','AOÛT','SEPTEMBRE','OCTOBRE','NOVEMBRE','DÉCEMBRE'][month] ORDER BY month)
                FILTER (WHERE seasonal_index > 1.1), []) AS high_months,
       coalesce(list(['JANVIER','FEVRIER','MARS','AVRIL','MAI','JUIN','JUILLET','AOÛT','SEPTEMBRE','OCTOBRE','NOVEMBRE','DÉCEMBRE'][month] ORDER BY month)
                FILTER (WHERE seasonal_index < 0.9), []) AS low_months,
       max(seasonal_index) - min(seasonal_index) AS amplitude
FROM seasonal_index
GROUP BY site_code, service, year
