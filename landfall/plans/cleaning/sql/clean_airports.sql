SELECT nullif(ident, '') AS identifier,
       nullif(type, '') AS ship_type,
       nullif(name, '') AS name,
       if(isnan(elevation_ft), NULL, elevation_ft) AS elevation_ft,
       iso_country AS country,
       CASE WHEN contains(iso_region, '-') THEN upper(split_part(iso_region, '-', 2))
            ELSE nullif(iso_region, '') END AS state,
       nullif(municipality, '') AS municipality,
       nullif(gps_code, '') AS gps_code,
       nullif(local_code, '') AS local_code,
       nullif(coordinates, '') AS coordinates
FROM raw_airport
WHERE iso_country = 'US'
