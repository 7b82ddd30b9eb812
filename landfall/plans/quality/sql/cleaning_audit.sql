-- uses: converted_records
SELECT column_name,
       count(*) AS row_count,
       count(*) FILTER (absent) AS missing,
       count(*) FILTER (NOT absent AND NOT usable) AS invalid,
       count(*) FILTER (usable AND number <> trunc(number)) AS truncated,
       count(*) FILTER (usable AND number IS NOT DISTINCT FROM trunc(number)) AS intact
FROM (
    SELECT examined.*, if(isnan(number), NULL, number) IS NULL AND text IS NULL AS absent
    FROM converted_records, LATERAL (VALUES
        ('cicid', cicid, NULL, usable_cicid IS NOT NULL),
        ('arrival_year', i94yr, NULL, usable_arrival_year IS NOT NULL),
        ('arrival_month', i94mon, NULL, usable_arrival_month IS NOT NULL),
        ('citizenship_code', i94cit, NULL, usable_citizenship_code IS NOT NULL),
        ('residence_code', i94res, NULL, usable_residence_code IS NOT NULL),
        ('arrival_date', arrdate, NULL, usable_arrival_date IS NOT NULL),
        ('arrival_mode', i94mode, NULL, usable_arrival_mode IS NOT NULL),
        ('departure_date', depdate, NULL, usable_departure_date IS NOT NULL),
        ('age', i94bir, NULL, usable_age IS NOT NULL),
        ('visa_type', i94visa, NULL, usable_visa_type IS NOT NULL),
        ('birth_year', biryear, NULL, usable_birth_year IS NOT NULL),
        ('admision_num', admnum, NULL, usable_admision_num IS NOT NULL),
        ('log_date', NULL, dtadfile, usable_log_date IS NOT NULL),
        ('date_allowed_stay', NULL, dtaddto, usable_date_allowed_stay IS NOT NULL)
    ) AS examined(column_name, number, text, usable)
    WHERE delivery = 1 AND (usable_cicid IS NOT NULL OR column_name = 'cicid')
)
GROUP BY column_name
