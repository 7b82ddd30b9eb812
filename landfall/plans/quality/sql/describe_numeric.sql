SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (
    SELECT column_name, CASE WHEN isfinite(value) THEN value END AS x
    FROM raw_immigration UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        cicid, i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa, "count",
        biryear, admnum))
)
GROUP BY column_name
