-- uses: delivered_lines
SELECT fields[1] AS dt,
       numbers[2] AS average_temperature,
       numbers[3] AS average_temperature_uncertainty,
       fields[4] AS city,
       fields[5] AS latitude,
       fields[6] AS longitude,
       url_decode(regexp_extract(file_path, '^temperature/Country=([^/]*)/', 1)) AS country
FROM (
    SELECT *, list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(field AS DOUBLE))
        THEN try_cast(field AS DOUBLE) END) AS numbers
    FROM delivered_lines
    WHERE file_path LIKE 'temperature/Country=%/%' AND line_text <> ''
)
