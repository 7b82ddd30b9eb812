-- uses: converted_records
SELECT usable_citizenship_code::VARCHAR AS i94cit, usable_residence_code::VARCHAR AS i94res,
       usable_arrival_mode::VARCHAR AS i94mode, usable_visa_type::VARCHAR AS i94visa,
       i94port, i94addr, entdepa, entdepd, matflag, gender, airline, fltno, visatype
FROM converted_records
WHERE delivery = 1
