-- uses: converted_records, labels_in_force
SELECT usable_cicid AS cicid,
       i94port AS port_code,
       coalesce(usable_arrival_date::VARCHAR, '1000-01-01') AS arrival_date,
       coalesce(usable_departure_date::VARCHAR, '1000-01-01') AS departure_date,
       concat_ws(',',
           if(usable_cicid IS NULL, 'no_id', NULL),
           if(usable_arrival_date IS NULL, 'no_arrival_date', NULL),
           if(usable_departure_date < usable_arrival_date, 'departure_before_arrival', NULL),
           if(code IS NULL, 'unknown_port', NULL)) AS reasons
FROM converted_records
LEFT JOIN labels_in_force ON table_name = 'port_code' AND code = i94port
WHERE delivery = 1 AND reasons <> ''
