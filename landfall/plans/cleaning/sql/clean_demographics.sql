SELECT array_to_string(list_transform(string_split(nullif(city, ''), ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ')
           AS city,
       array_to_string(list_transform(string_split(nullif(state, ''), ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ')
           AS state,
       if(isnan(median_age), NULL, median_age) AS median_age,
       male_population,
       female_population,
       total_population,
       number_of_veterans AS number_veterans,
       foreign_born,
       if(isnan(average_household_size), NULL, average_household_size) AS average_household_size,
       upper(nullif(state_code, '')) AS state_code,
       nullif(race, '') AS race,
       "count"
FROM raw_demographic
