-- uses: accepted_lines
SELECT fields[list_position(names, 'City')] AS city,
       fields[list_position(names, 'State')] AS state,
       numbers[list_position(names, 'Median Age')] AS median_age,
       try_cast(trunc(numbers[list_position(names, 'Male Population')]) AS INT) AS male_population,
       try_cast(trunc(numbers[list_position(names, 'Female Population')]) AS INT)
           AS female_population,
       try_cast(trunc(numbers[list_position(names, 'Total Population')]) AS INT)
           AS total_population,
       try_cast(trunc(numbers[list_position(names, 'Number of Veterans')]) AS INT)
           AS number_veterans,
       try_cast(trunc(numbers[list_position(names, 'Foreign-born')]) AS INT) AS foreign_born,
       numbers[list_position(names, 'Average Household Size')] AS average_household_size,
       fields[list_position(names, 'State Code')] AS state_code,
       fields[list_position(names, 'Race')] AS race,
       try_cast(trunc(numbers[list_position(names, 'Count')]) AS INT) AS "count"
FROM accepted_lines
WHERE dataset = 'demographic'
