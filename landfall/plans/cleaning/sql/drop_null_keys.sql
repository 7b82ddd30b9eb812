SELECT * FROM raw_immigration WHERE NOT isnan(cicid)
