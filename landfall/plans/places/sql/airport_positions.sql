-- Every valid coordinates text of the raw airports, in degrees.
SELECT DISTINCT coordinates,
       try_cast(split_part(coordinates, ',', 1) AS DOUBLE) AS lon,
       try_cast(split_part(coordinates, ',', 2) AS DOUBLE) AS lat
FROM raw_airport
WHERE regexp_full_match(coordinates, ' *-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)? *')
  AND abs(lon) <= 180 AND abs(lat) <= 90
