-- uses: clean_immigration
SELECT (row_number() OVER (ORDER BY clean_immigration))::INTEGER AS position, *
FROM clean_immigration
QUALIFY position <= 5
