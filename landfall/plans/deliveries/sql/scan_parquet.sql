SELECT * FROM raw_immigration
