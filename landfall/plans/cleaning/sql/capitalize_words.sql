SELECT city AS delivered,
       array_to_string(list_transform(string_split(city, ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ')
           AS cleaned,
       count(*) AS row_count
FROM raw_demographic
GROUP BY city
