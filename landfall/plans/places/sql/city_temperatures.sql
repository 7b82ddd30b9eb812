-- uses: join_city_temperature
SELECT city, state_code, race, "count", readings, mean_temperature FROM join_city_temperature
