-- uses: decode_labels
SELECT state, visa, count(*) AS arrivals, count(days) AS stays, avg(days) AS mean_stay_days
FROM (
    SELECT *, CASE WHEN '1000-01-01' NOT IN (arrival_date, departure_date)
                   THEN departure_date::DATE - arrival_date::DATE END AS days
    FROM decode_labels
)
GROUP BY state, visa
