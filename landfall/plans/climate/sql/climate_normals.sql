-- uses: site_month_temperatures
SELECT country, city, latitude, longitude, month[6:7]::INTEGER AS calendar_month,
       count(*) AS years, avg(temperature) AS normal, stddev_samp(temperature) AS stddev,
       min(temperature) AS coldest, max(temperature) AS warmest
FROM site_month_temperatures
GROUP BY ALL
