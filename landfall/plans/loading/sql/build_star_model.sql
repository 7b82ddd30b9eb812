-- uses: star_model
SELECT cicid, arrival_date, addr_code, state, port, citizenship, residence, mode, visa,
       arrival_flag_meaning, departure_flag_meaning, match_flag_meaning,
       city_count, population, airport_count
FROM star_model
