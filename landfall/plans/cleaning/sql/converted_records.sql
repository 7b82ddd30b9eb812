-- Every raw record of both deliveries, with each value that the cleaning can use as usable_*.
SELECT *,
       try_cast(trunc(cicid) AS BIGINT) AS usable_cicid,
       try_cast(trunc(i94yr) AS INTEGER) AS usable_arrival_year,
       try_cast(trunc(i94mon) AS INTEGER) AS usable_arrival_month,
       try_cast(trunc(i94cit) AS INTEGER) AS usable_citizenship_code,
       try_cast(trunc(i94res) AS INTEGER) AS usable_residence_code,
       try_cast(trunc(i94mode) AS INTEGER) AS usable_arrival_mode,
       try_cast(trunc(i94bir) AS INTEGER) AS usable_age,
       try_cast(trunc(i94visa) AS INTEGER) AS usable_visa_type,
       try_cast(trunc(biryear) AS INTEGER) AS usable_birth_year,
       try_cast(trunc(admnum) AS BIGINT) AS usable_admision_num,
       CASE WHEN trunc(arrdate) BETWEEN -103098 AND 106751
            THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END AS usable_arrival_date,
       CASE WHEN trunc(depdate) BETWEEN -103098 AND 106751
            THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END AS usable_departure_date,
       CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile[1:4] <> '0000'
            THEN try_cast(dtadfile[1:4] || '-' || dtadfile[5:6] || '-' || dtadfile[7:8] AS DATE)
       END AS usable_log_date,
       CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto[5:8] <> '0000'
            THEN try_cast(dtaddto[5:8] || '-' || dtaddto[1:2] || '-' || dtaddto[3:4] AS DATE)
       END AS usable_date_allowed_stay
FROM (
    SELECT 1 AS delivery, * FROM raw_immigration
    UNION ALL
    SELECT 2 AS delivery, * FROM raw_immigration_updates
)
