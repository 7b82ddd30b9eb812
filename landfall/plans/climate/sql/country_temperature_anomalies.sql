-- uses: site_anomalies
WITH years AS (
    SELECT country, year, count(*) AS sites, avg(anomaly) AS anomaly
    FROM (
        SELECT country, city, latitude, longitude, year(first_day)::INTEGER AS year,
               avg(anomaly) AS anomaly
        FROM site_anomalies GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT *, (
    SELECT avg(other.anomaly) FROM years AS other
    WHERE other.country = this.country AND this.year - other.year BETWEEN 0 AND 9
) AS anomaly_10_years
FROM years AS this
