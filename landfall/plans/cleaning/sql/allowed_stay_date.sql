-- uses: converted_records
SELECT dtaddto AS delivered,
       coalesce(usable_date_allowed_stay::VARCHAR, '1000-01-01') AS cleaned,
       count(*) AS row_count
FROM converted_records
WHERE delivery = 1
GROUP BY ALL
