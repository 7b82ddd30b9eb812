SELECT CASE WHEN isnan(COLUMNS(*)) IS NOT FALSE THEN 0 ELSE COLUMNS(*) END AS "\0"
FROM (
    SELECT i94yr, i94mon, i94cit, i94res, i94mode, i94bir, i94visa, biryear, admnum
    FROM raw_immigration
)
