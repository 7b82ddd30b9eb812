-- uses: clean_immigration, clean_demographics, clean_airports, clean_temperature, clean_labels
SELECT table_name, row_count,
       CASE WHEN table_name NOT IN ('flight_mode', 'visatype', 'flag_meaning')
            THEN row_count END AS id_count
FROM (
    SELECT table_name, count(*) AS row_count FROM clean_labels GROUP BY table_name
    UNION ALL SELECT 'immigration', count(*) FROM clean_immigration
    UNION ALL SELECT 'demographic', count(*) FROM clean_demographics
    UNION ALL SELECT 'airport_code', count(*) FROM clean_airports
    UNION ALL SELECT 'global_temperature', count(*) FROM clean_temperature
)
