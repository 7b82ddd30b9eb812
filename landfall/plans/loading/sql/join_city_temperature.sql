-- uses: clean_demographics, clean_temperature
SELECT place.*,
       (SELECT count(avg) FROM clean_temperature AS t WHERE t.city = place.city) AS readings,
       (SELECT avg(avg) FROM clean_temperature AS t WHERE t.city = place.city) AS mean_temperature
FROM clean_demographics AS place
