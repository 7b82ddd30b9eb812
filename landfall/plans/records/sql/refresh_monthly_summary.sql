-- uses: current_immigration_records, upsert_immigration
SELECT arrival_date[1:7] AS month, addr_code,
       count(*) FILTER (action IS NULL) AS records_before,
       count(action) AS records_after,
       count(action) FILTER (departure_date <> '1000-01-01') AS departed_after
FROM (SELECT * FROM upsert_immigration UNION ALL BY NAME SELECT * FROM current_immigration_records)
GROUP BY ALL
