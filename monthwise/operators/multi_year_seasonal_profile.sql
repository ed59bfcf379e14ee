-- uses: seasonal_index
-- Mean seasonal index of each calendar month over a series' complete years.
SELECT site_code, service, month, avg(seasonal_index) AS mean_index, count(*) AS years
FROM seasonal_index
GROUP BY site_code, service, month
