-- uses: clean_immigration, clean_demographics, clean_temperature
WITH series AS (
    SELECT state_code, month, coalesce(any_value(n), 0) AS arrivals,
           avg(temperature) AS mean_temperature
    FROM (
        SELECT DISTINCT state_code, city, unnest(range(1, 13))::INTEGER AS month
        FROM clean_demographics WHERE state_code IS NOT NULL
    )
    LEFT JOIN (
        SELECT city, date[6:7]::INTEGER AS month, avg(avg) AS temperature
        FROM clean_temperature WHERE date <> '1000-01-01' GROUP BY ALL
    ) USING (city, month)
    LEFT JOIN (
        SELECT addr_code AS state_code, arrival_date[6:7]::INTEGER AS month, count(*) AS n
        FROM clean_immigration WHERE arrival_date <> '1000-01-01' GROUP BY ALL
    ) USING (state_code, month)
    GROUP BY state_code, month
)
SELECT *
FROM series
LEFT JOIN (
    SELECT state_code, corr(arrivals, mean_temperature) AS correlation
    FROM series
    WHERE mean_temperature IS NOT NULL
    GROUP BY state_code
    HAVING count(*) >= 3 AND count(DISTINCT arrivals) > 1
       AND count(DISTINCT round(mean_temperature, 9)) > 1
) USING (state_code)
