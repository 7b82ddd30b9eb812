-- uses: decode_labels, state_demographics, clean_airports
SELECT decode_labels.*, cities AS city_count, population, airport_count
FROM decode_labels
LEFT JOIN state_demographics ON state_code = addr_code
LEFT JOIN (
    SELECT state AS addr_code, count(*) AS airport_count FROM clean_airports GROUP BY state
) USING (addr_code)
