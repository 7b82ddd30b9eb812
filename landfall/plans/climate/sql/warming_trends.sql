-- uses: site_month_temperatures
SELECT country, city, latitude, longitude, count(*) AS years, min(year) AS first_year,
       max(year) AS last_year, avg(temperature) AS mean_temperature,
       10 * covar_pop(temperature, year) / var_pop(year) AS degrees_per_decade
FROM (
    SELECT country, city, latitude, longitude, month[1:4]::INTEGER AS year,
           avg(temperature) AS temperature
    FROM site_month_temperatures
    GROUP BY ALL
    HAVING count(*) = 12
)
GROUP BY ALL
HAVING count(*) >= 3
