-- uses: clean_immigration
SELECT * FROM clean_immigration
