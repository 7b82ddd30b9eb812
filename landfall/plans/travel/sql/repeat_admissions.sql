-- uses: current_immigration_records
SELECT cicid, admision_num, row_number() OVER trips AS visit_no,
       lag(cicid) OVER trips AS previous_cicid,
       (arrival_date::DATE - lag(nullif(departure_date, '1000-01-01')::DATE) OVER trips)::INTEGER
           AS days_away
FROM current_immigration_records
WHERE admision_num > 0 AND arrival_date <> '1000-01-01'
WINDOW trips AS (PARTITION BY admision_num ORDER BY arrival_date, cicid)
QUALIFY visit_no > 1
