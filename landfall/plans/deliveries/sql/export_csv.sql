SELECT nullif(ident, '') AS ident,
       nullif(type, '') AS type,
       nullif(name, '') AS name,
       if(isnan(elevation_ft), NULL, elevation_ft) AS elevation_ft,
       nullif(continent, '') AS continent,
       nullif(iso_country, '') AS iso_country,
       nullif(iso_region, '') AS iso_region,
       nullif(municipality, '') AS municipality,
       nullif(gps_code, '') AS gps_code,
       nullif(iata_code, '') AS iata_code,
       nullif(local_code, '') AS local_code,
       nullif(coordinates, '') AS coordinates
FROM raw_airport
