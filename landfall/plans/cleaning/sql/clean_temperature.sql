-- uses: world_temperatures
SELECT * FROM world_temperatures WHERE country = 'United States'
