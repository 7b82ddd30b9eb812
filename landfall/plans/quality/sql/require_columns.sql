SELECT city, state, state_code FROM raw_demographic
