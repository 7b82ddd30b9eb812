-- uses: accepted_lines
SELECT fields[list_position(names, 'ident')] AS ident,
       fields[list_position(names, 'type')] AS type,
       fields[list_position(names, 'name')] AS name,
       numbers[list_position(names, 'elevation_ft')] AS elevation_ft,
       fields[list_position(names, 'continent')] AS continent,
       fields[list_position(names, 'iso_country')] AS iso_country,
       fields[list_position(names, 'iso_region')] AS iso_region,
       fields[list_position(names, 'municipality')] AS municipality,
       fields[list_position(names, 'gps_code')] AS gps_code,
       fields[list_position(names, 'iata_code')] AS iata_code,
       fields[list_position(names, 'local_code')] AS local_code,
       fields[list_position(names, 'coordinates')] AS coordinates
FROM accepted_lines
WHERE dataset = 'airport'
