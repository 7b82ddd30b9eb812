-- uses: converted_records
SELECT usable_cicid AS cicid, usable_arrival_year AS i94yr, usable_arrival_month AS i94mon,
       usable_citizenship_code AS i94cit, usable_residence_code AS i94res,
       usable_arrival_mode AS i94mode, usable_age AS i94bir, usable_visa_type AS i94visa,
       usable_birth_year AS biryear, usable_admision_num AS admnum
FROM converted_records
WHERE delivery = 1
