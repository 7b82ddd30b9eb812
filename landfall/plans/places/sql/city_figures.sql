-- One row per city, with the greatest of each of its figures.
-- uses: clean_demographics
SELECT state_code, city, max(total_population) AS total_population,
       max(number_veterans) AS number_veterans, max(foreign_born) AS foreign_born,
       max(median_age) AS median_age, max(average_household_size) AS average_household_size
FROM clean_demographics
WHERE state_code IS NOT NULL AND city IS NOT NULL
GROUP BY state_code, city
