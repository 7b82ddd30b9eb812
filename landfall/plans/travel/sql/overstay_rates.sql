-- uses: current_immigration_records, labels_in_force
SELECT citizenship_code, visa_type, label AS country, count(*) AS due,
       count(*) FILTER (departure_date <> '1000-01-01' AND departure_date > date_allowed_stay
                        AND departure_date <= '2017-03-31') AS left_late,
       count(*) FILTER (departure_date = '1000-01-01' OR departure_date > '2017-03-31')
           AS not_departed,
       (left_late + not_departed) / due AS overstay_rate
FROM current_immigration_records
LEFT JOIN labels_in_force
    ON table_name = 'country_residence_code' AND code = citizenship_code::VARCHAR
WHERE date_allowed_stay <> '1000-01-01' AND date_allowed_stay < '2017-03-31'
GROUP BY citizenship_code, visa_type, label
