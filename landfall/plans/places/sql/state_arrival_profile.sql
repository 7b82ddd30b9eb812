-- uses: labels_in_force, arrivals_with_state, state_demographics, clean_airports
SELECT *,
       CASE WHEN population > 0 THEN 1000 * arrivals / population END AS per_1000_residents,
       CASE WHEN airports > 0 THEN arrivals / airports END AS per_airport
FROM (
    SELECT code AS state_code, label AS state,
           (SELECT count(*) FROM arrivals_with_state AS a WHERE a.state_code = code) AS arrivals,
           (SELECT population FROM state_demographics AS d WHERE d.state_code = code) AS population,
           (SELECT count(DISTINCT identifier) FROM clean_airports AS p WHERE p.state = code)
               AS airports
    FROM labels_in_force
    WHERE table_name = 'address_code'
)
