-- uses: converted_records
SELECT port_code, rule, count(broken) AS tested, count(*) FILTER (broken) AS failed,
       failed / tested AS failure_rate
FROM (
    SELECT i94port AS port_code,
           NOT (usable_arrival_year = year(usable_arrival_date)
                AND usable_arrival_month = month(usable_arrival_date)) AS month_contradicts_date,
           year(usable_arrival_date) - usable_birth_year - usable_age NOT BETWEEN 0 AND 1
               AS age_contradicts_birth_year,
           usable_departure_date < usable_arrival_date AS left_before_arrival,
           usable_log_date < usable_arrival_date AS filed_before_arrival,
           usable_date_allowed_stay < usable_arrival_date AS expired_before_arrival,
           CASE WHEN matflag <> '' THEN usable_departure_date IS NULL END
               AS matched_without_departure
    FROM converted_records
    WHERE delivery = 1 AND usable_cicid IS NOT NULL
) UNPIVOT (broken FOR rule IN (* EXCLUDE (port_code)))
GROUP BY port_code, rule
HAVING failed > 0
