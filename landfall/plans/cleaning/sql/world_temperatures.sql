-- The cleaned temperature readings of every country.
SELECT CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt[1:4] <> '0000'
                 AND try_cast(dt AS DATE) IS NOT NULL
            THEN dt ELSE '1000-01-01' END AS date,
       if(isnan(average_temperature), NULL, average_temperature) AS avg,
       if(isnan(average_temperature_uncertainty), NULL, average_temperature_uncertainty)
           AS avg_uncertainty,
       array_to_string(list_transform(string_split(city, ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ') AS city,
       nullif(country, '') AS country,
       nullif(latitude, '') AS latitude,
       nullif(longitude, '') AS longitude
FROM raw_temperature
WHERE dt <> '' AND city <> ''
