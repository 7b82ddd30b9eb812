-- uses: ranked_versions
WITH winners AS (
    SELECT * FROM ranked_versions
    QUALIFY row_number() OVER (PARTITION BY cicid, delivery ORDER BY standing) = 1
)
SELECT b.cicid,
       CASE WHEN a.cicid IS NULL THEN 'new'
            WHEN b.standing = a.standing THEN 'same'
            WHEN b.standing < a.standing THEN 'newer'
            ELSE 'stale' END AS status,
       CASE WHEN a.cicid IS NOT NULL THEN concat_ws(',',
           if(a.arrival_year IS DISTINCT FROM b.arrival_year, 'arrival_year', NULL),
           if(a.arrival_month IS DISTINCT FROM b.arrival_month, 'arrival_month', NULL),
           if(a.citizenship_code IS DISTINCT FROM b.citizenship_code, 'citizenship_code', NULL),
           if(a.residence_code IS DISTINCT FROM b.residence_code, 'residence_code', NULL),
           if(a.port_code IS DISTINCT FROM b.port_code, 'port_code', NULL),
           if(a.arrival_date IS DISTINCT FROM b.arrival_date, 'arrival_date', NULL),
           if(a.arrival_mode IS DISTINCT FROM b.arrival_mode, 'arrival_mode', NULL),
           if(a.addr_code IS DISTINCT FROM b.addr_code, 'addr_code', NULL),
           if(a.departure_date IS DISTINCT FROM b.departure_date, 'departure_date', NULL),
           if(a.age IS DISTINCT FROM b.age, 'age', NULL),
           if(a.visa_type IS DISTINCT FROM b.visa_type, 'visa_type', NULL),
           if(a.count IS DISTINCT FROM b.count, 'count', NULL),
           if(a.log_date IS DISTINCT FROM b.log_date, 'log_date', NULL),
           if(a.arrival_flag IS DISTINCT FROM b.arrival_flag, 'arrival_flag', NULL),
           if(a.departure_flag IS DISTINCT FROM b.departure_flag, 'departure_flag', NULL),
           if(a.match_flag IS DISTINCT FROM b.match_flag, 'match_flag', NULL),
           if(a.birth_year IS DISTINCT FROM b.birth_year, 'birth_year', NULL),
           if(a.date_allowed_stay IS DISTINCT FROM b.date_allowed_stay, 'date_allowed_stay', NULL),
           if(a.gender IS DISTINCT FROM b.gender, 'gender', NULL),
           if(a.airline IS DISTINCT FROM b.airline, 'airline', NULL),
           if(a.admision_num IS DISTINCT FROM b.admision_num, 'admision_num', NULL),
           if(a.flight_num IS DISTINCT FROM b.flight_num, 'flight_num', NULL),
           if(a.visatype IS DISTINCT FROM b.visatype, 'visatype', NULL)
       ) END AS changed_columns
FROM winners AS b
LEFT JOIN winners AS a ON a.cicid = b.cicid AND a.delivery = 1
WHERE b.delivery = 2
