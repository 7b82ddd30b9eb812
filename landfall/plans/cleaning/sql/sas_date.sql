-- uses: converted_records
SELECT depdate AS delivered,
       coalesce(usable_departure_date::VARCHAR, '1000-01-01') AS cleaned,
       count(*) AS row_count
FROM converted_records
WHERE delivery = 1
GROUP BY ALL
