SELECT * FROM raw_immigration WHERE depdate IS NULL OR isnan(depdate)
