-- uses: clean_demographics
SELECT * FROM clean_demographics
