-- uses: clean_demographics
SELECT state_code, city, figure, min(value) AS lowest, max(value) AS highest
FROM clean_demographics UNPIVOT (value FOR figure IN (
    total_population, number_veterans, foreign_born, median_age, average_household_size))
WHERE state_code IS NOT NULL AND city IS NOT NULL
GROUP BY state_code, city, figure
HAVING count(DISTINCT value) > 1
