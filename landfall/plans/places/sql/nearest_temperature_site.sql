-- uses: airport_positions, airport_site_distances
SELECT DISTINCT ident, coordinates, country, city, latitude, longitude, distance_km
FROM raw_airport
JOIN airport_positions USING (coordinates)
LEFT JOIN (
    SELECT * FROM airport_site_distances
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (
        PARTITION BY coordinates ORDER BY round(distance_km, 7), country, city, latitude, longitude
    ) = 1
) USING (coordinates)
WHERE ident <> ''
