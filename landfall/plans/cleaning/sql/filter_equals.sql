SELECT * FROM raw_airport WHERE iso_country = 'US'
