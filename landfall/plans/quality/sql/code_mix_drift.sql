-- uses: clean_immigration
WITH shares AS (
    SELECT column_name, month, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, month) AS share
    FROM (
        SELECT date_trunc('month', arrival_date::DATE) AS month, port_code, addr_code,
               residence_code::VARCHAR AS residence_code, visatype, airline
        FROM clean_immigration
        WHERE arrival_date <> '1000-01-01'
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (port_code, addr_code, residence_code, visatype, airline))
    GROUP BY column_name, month, value
)
SELECT coalesce(this.column_name, earlier.column_name) AS column_name,
       strftime(coalesce(this.month, earlier.month + INTERVAL 1 MONTH), '%Y-%m') AS month,
       sum(this.n)::BIGINT AS arrivals,
       count(*) FILTER (earlier.n IS NULL) AS new_values,
       sum(abs(coalesce(this.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance
FROM shares AS this
FULL JOIN shares AS earlier
    ON earlier.column_name = this.column_name AND earlier.month + INTERVAL 1 MONTH = this.month
   AND earlier.value IS NOT DISTINCT FROM this.value
GROUP BY 1, 2
HAVING count(this.n) > 0 AND count(earlier.n) > 0
