SELECT 'raw_immigration' AS table_name, column_name, row_count, non_null
FROM (
    SELECT count(*) AS row_count,
           count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                      THEN COLUMNS(*) END) AS "\0"
    FROM raw_immigration
) UNPIVOT (non_null FOR column_name IN (* EXCLUDE (row_count)))
UNION ALL
SELECT 'raw_demographic' AS table_name, column_name, row_count, non_null
FROM (
    SELECT count(*) AS row_count,
           count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                      THEN COLUMNS(*) END) AS "\0"
    FROM raw_demographic
) UNPIVOT (non_null FOR column_name IN (* EXCLUDE (row_count)))
UNION ALL
SELECT 'raw_airport' AS table_name, column_name, row_count, non_null
FROM (
    SELECT count(*) AS row_count,
           count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                      THEN COLUMNS(*) END) AS "\0"
    FROM raw_airport
) UNPIVOT (non_null FOR column_name IN (* EXCLUDE (row_count)))
UNION ALL
SELECT 'raw_temperature' AS table_name, column_name, row_count, non_null
FROM (
    SELECT count(*) AS row_count,
           count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                      THEN COLUMNS(*) END) AS "\0"
    FROM raw_temperature
) UNPIVOT (non_null FOR column_name IN (* EXCLUDE (row_count)))
