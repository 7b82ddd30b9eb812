-- uses: read_temperature_folders
SELECT nullif(country, '') AS country,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT country, false AS added FROM raw_temperature
    UNION ALL
    SELECT country, true FROM read_temperature_folders
)
GROUP BY ALL
