-- uses: clean_temperature
SELECT row_number() OVER (ORDER BY date, city, latitude, longitude, avg, avg_uncertainty)::INTEGER
           AS position, *
FROM clean_temperature
QUALIFY position <= 5
