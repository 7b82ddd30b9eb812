-- uses: load_warehouse, load_immigration_csv, read_demographic_files, read_airport_files
-- uses: read_temperature_folders, labels_in_force
WITH delivered AS (
    SELECT 'immigration' AS table_name, count(*) AS added FROM load_immigration_csv
    UNION ALL SELECT 'demographic', count(*) FROM read_demographic_files
    UNION ALL SELECT 'airport_code', count(*) FROM read_airport_files WHERE iso_country = 'US'
    UNION ALL SELECT 'global_temperature', count(*) FROM read_temperature_folders
              WHERE country = 'United States' AND dt <> '' AND city <> ''
    UNION ALL SELECT table_name, row_count FROM load_warehouse WHERE table_name = 'flag_meaning'
), runs AS (
    SELECT 1 AS run, table_name, if(table_name = 'flag_meaning', 0, row_count) AS rows_added
    FROM load_warehouse
    UNION ALL
    SELECT 2, table_name, coalesce(added, 0)
    FROM load_warehouse LEFT JOIN delivered USING (table_name)
), decoded AS (
    SELECT count(label) AS flags
    FROM (
        SELECT arrival_flag FROM clean_immigration
        UNION ALL SELECT arrival_flag FROM load_immigration_csv
    )
    JOIN labels_in_force ON table_name = 'flag_meaning' AND code = arrival_flag
)
SELECT *, (sum(rows_added) OVER (PARTITION BY table_name ORDER BY run))::BIGINT AS row_count,
       CASE WHEN table_name = 'global_temperature'
            THEN if(run = 1, (SELECT count(*) FROM raw_temperature), 0) END AS split_rows,
       CASE WHEN table_name = 'immigration'
            THEN if(run = 1, 0, (SELECT flags FROM decoded)) END AS flags_decoded
FROM runs
