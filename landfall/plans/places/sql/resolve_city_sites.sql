-- uses: city_figures, clean_airports, site_month_temperatures, airport_site_distances
SELECT state_code, city, coalesce(candidates, 0) AS candidates, latitude, longitude, distance_km
FROM city_figures
LEFT JOIN (
    SELECT city, count(DISTINCT (latitude, longitude)) AS candidates
    FROM site_month_temperatures
    WHERE country = 'United States' AND lat_deg IS NOT NULL AND lon_deg IS NOT NULL
    GROUP BY city
) USING (city)
LEFT JOIN (
    SELECT state AS state_code, city, latitude, longitude, distance_km
    FROM clean_airports JOIN airport_site_distances AS site USING (coordinates)
    WHERE site.country = 'United States' AND lower(municipality) = lower(city)
      AND distance_km <= 100
    QUALIFY row_number() OVER (
        PARTITION BY state, city ORDER BY round(distance_km, 7), latitude, longitude
    ) = 1
) USING (state_code, city)
