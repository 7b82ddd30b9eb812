-- uses: partition_temperatures
SELECT * FROM partition_temperatures WHERE country = 'United States'
