-- The cleaned arrivals of both deliveries with the labels of their codes.
-- uses: delivered_arrivals, labels_in_force
SELECT arrival.*,
       CASE WHEN address.code IS NOT NULL THEN address.label
            WHEN addr_code IS NOT NULL THEN (
                SELECT label FROM labels_in_force WHERE table_name = 'address_code' AND code = '99'
            ) END AS state,
       port.label AS port,
       citizenship.label AS citizenship,
       residence.label AS residence,
       travel.label AS mode,
       visa.label AS visa,
       arrived.label AS arrival_flag_meaning,
       departed.label AS departure_flag_meaning,
       matching.label AS match_flag_meaning
FROM delivered_arrivals AS arrival
LEFT JOIN labels_in_force AS address
    ON address.table_name = 'address_code' AND address.code = addr_code
LEFT JOIN labels_in_force AS port ON port.table_name = 'port_code' AND port.code = port_code
LEFT JOIN labels_in_force AS citizenship
    ON citizenship.table_name = 'country_residence_code'
   AND citizenship.code = citizenship_code::VARCHAR
LEFT JOIN labels_in_force AS residence
    ON residence.table_name = 'country_residence_code' AND residence.code = residence_code::VARCHAR
LEFT JOIN labels_in_force AS travel
    ON travel.table_name = 'flight_mode' AND travel.code = arrival_mode::VARCHAR
LEFT JOIN labels_in_force AS visa ON visa.table_name = 'visatype' AND visa.code = visa_type::VARCHAR
LEFT JOIN labels_in_force AS arrived
    ON arrived.table_name = 'flag_meaning' AND arrived.code = arrival_flag
LEFT JOIN labels_in_force AS departed
    ON departed.table_name = 'flag_meaning' AND departed.code = departure_flag
LEFT JOIN labels_in_force AS matching
    ON matching.table_name = 'flag_meaning' AND matching.code = match_flag
