SELECT 'raw_immigration' AS table_name, count(*) AS row_count FROM raw_immigration
UNION ALL SELECT 'raw_demographic', count(*) FROM raw_demographic
UNION ALL SELECT 'raw_airport', count(*) FROM raw_airport
UNION ALL SELECT 'raw_temperature', count(*) FROM raw_temperature
