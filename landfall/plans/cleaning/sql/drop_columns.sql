SELECT * EXCLUDE (visapost, occup, entdepu, insnum) FROM raw_immigration
