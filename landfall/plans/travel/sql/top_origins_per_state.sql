-- uses: arrivals_with_state, labels_in_force
SELECT state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY count(*) DESC, residence_code))::INTEGER
           AS position,
       residence_code, label AS country, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS share
FROM arrivals_with_state
LEFT JOIN labels_in_force
    ON table_name = 'country_residence_code' AND code = residence_code::VARCHAR
WHERE residence_code <> 0
GROUP BY state_code, residence_code, label
QUALIFY position <= 5
