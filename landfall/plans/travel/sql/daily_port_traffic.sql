-- uses: clean_immigration
WITH days AS (
    SELECT port_code, arrival_date::DATE AS day, count(*) AS n
    FROM clean_immigration
    WHERE port_code IS NOT NULL AND arrival_date <> '1000-01-01'
    GROUP BY ALL
)
SELECT port_code, this.day::VARCHAR AS arrival_date, this.n AS arrivals,
       sum(other.n) FILTER (this.day - other.day BETWEEN 0 AND 6) / 7 AS mean_7_days,
       coalesce(sum(other.n) FILTER (this.day - other.day BETWEEN 1 AND 28), 0)::BIGINT
           AS prior_28_days,
       this.n >= 5 AND 28 * this.n > 3 * prior_28_days AS surge
FROM days AS this JOIN days AS other USING (port_code)
GROUP BY port_code, this.day, this.n
