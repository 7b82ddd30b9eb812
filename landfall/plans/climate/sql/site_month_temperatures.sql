-- uses: world_temperatures
SELECT country, city, latitude, longitude, date[1:7] AS month,
       avg(DISTINCT avg) AS temperature, count(DISTINCT avg) AS value_count,
       CASE WHEN regexp_full_match(latitude, '[0-9]+(\.[0-9]+)?[NS]')
                 AND try_cast(latitude[:-2] AS DOUBLE) <= 90
            THEN try_cast(latitude[:-2] AS DOUBLE) * if(latitude LIKE '%S', -1, 1) END AS lat_deg,
       CASE WHEN regexp_full_match(longitude, '[0-9]+(\.[0-9]+)?[EW]')
                 AND try_cast(longitude[:-2] AS DOUBLE) <= 180
            THEN try_cast(longitude[:-2] AS DOUBLE) * if(longitude LIKE '%W', -1, 1) END AS lon_deg
FROM world_temperatures
WHERE date <> '1000-01-01' AND isfinite(avg)
  AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY country, city, latitude, longitude, month
