-- uses: clean_immigration, clean_airports
SELECT *, nullif((SELECT count(*) FROM clean_airports WHERE state = addr_code), 0) AS airport_count
FROM clean_immigration
