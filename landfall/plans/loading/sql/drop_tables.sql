-- uses: clean_immigration, clean_demographics
SELECT 'arrival_star' AS table_name, count(*) AS row_count FROM clean_immigration
UNION ALL SELECT 'city_star', count(*) FROM clean_demographics
