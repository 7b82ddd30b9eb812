-- uses: read_temperature_folders
SELECT * FROM read_temperature_folders WHERE country = 'United States'
