-- The haversine distance from each airport position to the sites within a degree of its latitude.
-- uses: airport_positions, site_month_temperatures
SELECT coordinates, country, city, latitude, longitude,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(lat_deg - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(lat_deg)) * pow(sin(radians(lon_deg - lon) / 2), 2)
       ))) AS distance_km
FROM airport_positions
JOIN (
    SELECT DISTINCT country, city, latitude, longitude, lat_deg, lon_deg
    FROM site_month_temperatures
    WHERE lon_deg IS NOT NULL
) ON lat_deg BETWEEN lat - 1 AND lat + 1
