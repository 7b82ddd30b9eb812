-- uses: clean_immigration, clean_demographics, clean_airports, clean_temperature, clean_labels
SELECT source, rows_read, rows_read - in_scope AS filtered_out, in_scope - rows_kept AS rejected,
       rows_kept
FROM (
    SELECT 'raw_immigration' AS source, count(*) AS rows_read, count(*) AS in_scope,
           (SELECT count(*) FROM clean_immigration) AS rows_kept
    FROM raw_immigration
    UNION ALL
    SELECT 'raw_demographic', count(*), count(*), (SELECT count(*) FROM clean_demographics)
    FROM raw_demographic
    UNION ALL
    SELECT 'raw_airport', count(*), count(*) FILTER (iso_country = 'US'),
           (SELECT count(*) FROM clean_airports)
    FROM raw_airport
    UNION ALL
    SELECT 'raw_temperature', count(*), count(*) FILTER (country = 'United States'),
           (SELECT count(*) FROM clean_temperature)
    FROM raw_temperature
    UNION ALL
    SELECT 'label_sheets', count(*),
           count(*) FILTER (sheet IN ('I94CIT & I94RES', 'I94ADDR', 'I94PORT', 'I94MODE', 'I94VISA',
                                      'Flags Meaning')),
           (SELECT count(*) FROM clean_labels)
    FROM label_sheets
)
