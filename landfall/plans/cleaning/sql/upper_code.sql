SELECT state_code AS delivered, upper(state_code) AS cleaned, count(*) AS row_count
FROM raw_demographic
GROUP BY state_code
