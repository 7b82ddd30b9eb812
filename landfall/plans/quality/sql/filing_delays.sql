-- uses: clean_immigration
SELECT port_code, count(*) AS records, count(*) FILTER (delay > 7) AS late_records,
       avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100]::INTEGER AS p95_delay
FROM (
    SELECT port_code, log_date::DATE - arrival_date::DATE AS delay
    FROM clean_immigration
    WHERE arrival_date <> '1000-01-01' AND log_date <> '1000-01-01'
)
GROUP BY port_code
