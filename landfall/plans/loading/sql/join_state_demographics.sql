-- uses: clean_immigration, state_demographics
SELECT clean_immigration.*, cities AS city_count, population
FROM clean_immigration LEFT JOIN state_demographics ON state_code = addr_code
