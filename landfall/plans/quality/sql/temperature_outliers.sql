-- uses: site_month_temperatures
WITH months AS (
    SELECT *, month[6:7] AS season FROM site_month_temperatures
), seasons AS (
    SELECT country, city, latitude, longitude, season,
           count(*) - 1 AS freedom, var_pop(temperature) * count(*) AS squares
    FROM months GROUP BY ALL
), pooled AS (
    SELECT country, city, latitude, longitude, this.season,
           sum(other.squares) / sum(other.freedom) AS pooled_variance,
           greatest(0, 10 - this.freedom) AS borrowed
    FROM seasons AS this JOIN seasons AS other USING (country, city, latitude, longitude)
    WHERE other.season <> this.season AND other.freedom > 0
    GROUP BY country, city, latitude, longitude, this.season, this.freedom
), compared AS (
    SELECT *, avg(temperature) OVER other_years AS expected,
           count(*) OVER other_years AS n, var_pop(temperature) OVER other_years AS own_variance
    FROM months LEFT JOIN pooled USING (country, city, latitude, longitude, season)
    WINDOW other_years AS (
        PARTITION BY country, city, latitude, longitude, season
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), spreads AS (
    SELECT *, sqrt((n * own_variance + coalesce(borrowed * pooled_variance, 0))
                   / nullif(n - 1 + coalesce(borrowed, 0), 0)) AS spread
    FROM compared
)
SELECT country, city, latitude, longitude, month, temperature, expected,
       (temperature - expected) / if(spread < 0.1, 0.1, spread) AS score,
       if(score IS NULL, 'untestable', 'outlier') AS status
FROM spreads
WHERE score IS NULL OR abs(score) > 3
