-- The arrivals of both deliveries; among those of a record, a lower standing wins.
-- uses: delivered_arrivals
SELECT *, dense_rank() OVER (
    PARTITION BY cicid
    ORDER BY log_date DESC, departure_date DESC, arrival_year DESC, arrival_month DESC,
             citizenship_code DESC, residence_code DESC, port_code DESC NULLS LAST,
             arrival_date DESC, arrival_mode DESC, addr_code DESC NULLS LAST, age DESC,
             visa_type DESC, "count" DESC NULLS LAST, arrival_flag DESC NULLS LAST,
             departure_flag DESC NULLS LAST, match_flag DESC NULLS LAST, birth_year DESC,
             date_allowed_stay DESC, gender DESC NULLS LAST, airline DESC NULLS LAST,
             admision_num DESC, flight_num DESC NULLS LAST, visatype DESC NULLS LAST
) AS standing
FROM delivered_arrivals
