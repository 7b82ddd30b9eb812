-- Each month of a site with its distance from the site's normal.
-- uses: site_month_temperatures, climate_normals
SELECT country, city, latitude, longitude, (month || '-01')::DATE AS first_day,
       temperature - normal AS anomaly
FROM (SELECT *, month[6:7]::INTEGER AS calendar_month FROM site_month_temperatures)
JOIN climate_normals USING (country, city, latitude, longitude, calendar_month)
