-- uses: accepted_lines
SELECT try_cast(whole[list_position(names, 'cicid')] AS BIGINT) AS cicid,
       integers[list_position(names, 'i94yr')] AS arrival_year,
       integers[list_position(names, 'i94mon')] AS arrival_month,
       integers[list_position(names, 'i94cit')] AS citizenship_code,
       integers[list_position(names, 'i94res')] AS residence_code,
       fields[list_position(names, 'i94port')] AS port_code,
       sas_dates[list_position(names, 'arrdate')] AS arrival_date,
       integers[list_position(names, 'i94mode')] AS arrival_mode,
       fields[list_position(names, 'i94addr')] AS addr_code,
       sas_dates[list_position(names, 'depdate')] AS departure_date,
       integers[list_position(names, 'i94bir')] AS age,
       integers[list_position(names, 'i94visa')] AS visa_type,
       numbers[list_position(names, 'count')] AS "count",
       coalesce(CASE WHEN regexp_full_match(filed, '[0-9]{8}') AND filed[1:4] <> '0000'
                     THEN try_strptime(filed, '%Y%m%d')::DATE::VARCHAR END,
                '1000-01-01') AS log_date,
       fields[list_position(names, 'entdepa')] AS arrival_flag,
       fields[list_position(names, 'entdepd')] AS departure_flag,
       fields[list_position(names, 'matflag')] AS match_flag,
       integers[list_position(names, 'biryear')] AS birth_year,
       coalesce(CASE WHEN regexp_full_match(allowed, '[0-9]{8}') AND allowed[5:8] <> '0000'
                     THEN try_strptime(allowed, '%m%d%Y')::DATE::VARCHAR END,
                '1000-01-01') AS date_allowed_stay,
       fields[list_position(names, 'gender')] AS gender,
       fields[list_position(names, 'airline')] AS airline,
       coalesce(try_cast(whole[list_position(names, 'admnum')] AS BIGINT), 0) AS admision_num,
       fields[list_position(names, 'fltno')] AS flight_num,
       fields[list_position(names, 'visatype')] AS visatype
FROM (
    SELECT *,
           fields[list_position(names, 'dtadfile')] AS filed,
           fields[list_position(names, 'dtaddto')] AS allowed,
           list_transform(whole, lambda n: coalesce(try_cast(n AS INTEGER), 0)) AS integers,
           list_transform(whole, lambda n: CASE
               WHEN n BETWEEN -103098 AND 106751 THEN (DATE '1960-01-01' + n::INTEGER)::VARCHAR
               ELSE '1000-01-01' END) AS sas_dates
    FROM (
        SELECT *, list_transform(list_resize(numbers, len(names)), lambda n: trunc(n)) AS whole
        FROM accepted_lines
        WHERE dataset = 'immigration'
    )
)
WHERE cicid IS NOT NULL
