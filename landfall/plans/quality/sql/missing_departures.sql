-- uses: converted_records
SELECT usable_cicid AS cicid,
       i94port AS port_code,
       coalesce(usable_arrival_date::VARCHAR, '1000-01-01') AS arrival_date,
       coalesce(usable_date_allowed_stay::VARCHAR, '1000-01-01') AS date_allowed_stay,
       coalesce(usable_log_date::VARCHAR, '1000-01-01') AS log_date,
       CASE WHEN NOT isnan(depdate) THEN 'out_of_range' ELSE 'missing' END AS cause
FROM converted_records
WHERE delivery = 1 AND usable_cicid IS NOT NULL AND usable_departure_date IS NULL
