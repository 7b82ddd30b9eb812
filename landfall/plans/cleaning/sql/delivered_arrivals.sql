-- The cleaned arrivals of the first and the second delivery.
-- uses: converted_records
SELECT delivery,
       usable_cicid AS cicid,
       coalesce(usable_arrival_year, 0) AS arrival_year,
       coalesce(usable_arrival_month, 0) AS arrival_month,
       coalesce(usable_citizenship_code, 0) AS citizenship_code,
       coalesce(usable_residence_code, 0) AS residence_code,
       i94port AS port_code,
       coalesce(usable_arrival_date::VARCHAR, '1000-01-01') AS arrival_date,
       coalesce(usable_arrival_mode, 0) AS arrival_mode,
       i94addr AS addr_code,
       coalesce(usable_departure_date::VARCHAR, '1000-01-01') AS departure_date,
       coalesce(usable_age, 0) AS age,
       coalesce(usable_visa_type, 0) AS visa_type,
       "count",
       coalesce(usable_log_date::VARCHAR, '1000-01-01') AS log_date,
       entdepa AS arrival_flag,
       entdepd AS departure_flag,
       matflag AS match_flag,
       coalesce(usable_birth_year, 0) AS birth_year,
       coalesce(usable_date_allowed_stay::VARCHAR, '1000-01-01') AS date_allowed_stay,
       gender,
       airline,
       coalesce(usable_admision_num, 0) AS admision_num,
       fltno AS flight_num,
       visatype
FROM converted_records
WHERE usable_cicid IS NOT NULL
