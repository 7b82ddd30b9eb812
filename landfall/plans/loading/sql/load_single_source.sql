-- uses: decoded_deliveries, state_demographics, clean_airports, read_airport_files
WITH airports AS (
    SELECT state AS addr_code FROM clean_airports
    UNION ALL
    SELECT if(contains(iso_region, '-'), upper(split_part(iso_region, '-', 2)), iso_region)
    FROM read_airport_files WHERE iso_country = 'US'
)
SELECT cicid, arrival_date, addr_code, arrival.state, port, citizenship, residence, mode, visa,
       arrival_flag_meaning, departure_flag_meaning, match_flag_meaning,
       cities AS city_count, population, airport_count
FROM decoded_deliveries AS arrival
LEFT JOIN state_demographics ON state_code = addr_code
LEFT JOIN (SELECT addr_code, count(*) AS airport_count FROM airports GROUP BY ALL) USING (addr_code)
