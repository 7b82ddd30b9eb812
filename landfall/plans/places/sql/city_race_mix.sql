-- uses: clean_demographics
SELECT state_code, city, count(*) AS races, first(race ORDER BY n DESC, race) AS largest_race,
       max(share) AS largest_share, 1 - sum(share * share) AS diversity
FROM (
    SELECT state_code, city, race, max("count") AS n,
           max("count") / sum(max("count")) OVER (PARTITION BY state_code, city) AS share
    FROM clean_demographics
    WHERE state_code IS NOT NULL AND city IS NOT NULL AND race IS NOT NULL AND "count" > 0
    GROUP BY state_code, city, race
)
GROUP BY state_code, city
