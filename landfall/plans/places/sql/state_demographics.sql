-- uses: city_figures
SELECT state_code, count(*) AS cities, sum(total_population)::BIGINT AS population,
       sum(number_veterans)::BIGINT AS veterans, sum(foreign_born)::BIGINT AS foreign_born,
       sum(median_age * total_population) FILTER (total_population > 0)
           / sum(total_population) FILTER (total_population > 0 AND median_age IS NOT NULL)
           AS weighted_age
FROM city_figures
GROUP BY state_code
