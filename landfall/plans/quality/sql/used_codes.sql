-- One row per arrival and coded column that holds a value.
-- uses: clean_immigration
SELECT used[1] AS column_name, used[2] AS table_name, used[3] AS code, log_date
FROM (
    SELECT log_date, unnest([
        ['addr_code', 'address_code', addr_code],
        ['port_code', 'port_code', port_code],
        ['citizenship_code', 'country_residence_code', citizenship_code::VARCHAR],
        ['residence_code', 'country_residence_code', residence_code::VARCHAR],
        ['arrival_mode', 'flight_mode', arrival_mode::VARCHAR],
        ['visa_type', 'visatype', visa_type::VARCHAR],
        ['arrival_flag', 'flag_meaning', arrival_flag],
        ['departure_flag', 'flag_meaning', departure_flag],
        ['match_flag', 'flag_meaning', match_flag]
    ]) AS used
    FROM clean_immigration
)
WHERE used[3] IS NOT NULL
