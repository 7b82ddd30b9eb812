-- uses: site_anomalies, climate_normals
WITH gaps AS (
    SELECT *, lead(anomaly) OVER site AS next_anomaly,
           date_diff('month', first_day, lead(first_day) OVER site) AS steps
    FROM site_anomalies
    WINDOW site AS (PARTITION BY country, city, latitude, longitude ORDER BY first_day)
), missing AS (
    SELECT *, first_day + to_months(step::INTEGER) AS day, month(day) AS calendar_month
    FROM gaps JOIN range(1, 13) AS numbers(step) ON step < steps
    WHERE steps <= 13
)
SELECT country, city, latitude, longitude, strftime(day, '%Y-%m') AS month,
       (steps - 1)::INTEGER AS gap_months,
       normal + (anomaly * (steps - step) + next_anomaly * step) / steps AS estimate
FROM missing LEFT JOIN climate_normals USING (country, city, latitude, longitude, calendar_month)
