-- uses: star_model, city_temperatures
SELECT addr_code, state, population, airport_count, count(*) AS arrivals,
       (SELECT max(mean_temperature) FROM city_temperatures WHERE state_code = addr_code)
           AS warmest_city_temperature
FROM star_model
GROUP BY addr_code, state, population, airport_count
