-- uses: current_immigration_records
WITH stays AS (
    SELECT visatype, departure_date <> '1000-01-01' AND departure_date <= '2017-03-31' AS ended,
           (if(ended, departure_date, '2017-03-31')::DATE - arrival_date::DATE)::INTEGER AS length
    FROM current_immigration_records
    WHERE arrival_date <> '1000-01-01' AND arrival_date <= '2017-03-31'
      AND (departure_date = '1000-01-01' OR departure_date >= arrival_date)
), steps AS (
    SELECT ends.visatype, ends.length AS days, count(*) AS at_risk,
           count(*) FILTER (ended AND stays.length = ends.length) AS departed
    FROM (SELECT DISTINCT visatype, length FROM stays WHERE ended) AS ends
    JOIN stays ON stays.visatype IS NOT DISTINCT FROM ends.visatype AND stays.length >= ends.length
    GROUP BY ALL
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY visatype ORDER BY days) AS remaining
FROM steps
