SELECT nullif(dt, '') AS dt,
       if(isnan(average_temperature), NULL, average_temperature) AS average_temperature,
       if(isnan(average_temperature_uncertainty), NULL, average_temperature_uncertainty)
           AS average_temperature_uncertainty,
       nullif(city, '') AS city,
       nullif(latitude, '') AS latitude,
       nullif(longitude, '') AS longitude,
       nullif(country, '') AS country
FROM raw_temperature
