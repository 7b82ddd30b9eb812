SELECT nullif(country, '') AS country, count(*) AS row_count FROM raw_temperature GROUP BY ALL
