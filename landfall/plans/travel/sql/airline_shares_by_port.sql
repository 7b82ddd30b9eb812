-- uses: clean_immigration
SELECT port_code, sum(n)::BIGINT AS arrivals, count(*) AS airlines, sum(flights)::BIGINT AS flights,
       first(airline ORDER BY n DESC, airline) AS top_airline, max(share) AS top_share,
       sum(share * share) AS concentration
FROM (
    SELECT port_code, airline, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share,
           count(DISTINCT (arrival_date, ltrim(flight_num, '0')))
               FILTER (arrival_date <> '1000-01-01' AND flight_num IS NOT NULL) AS flights
    FROM clean_immigration
    WHERE arrival_mode = 1 AND port_code IS NOT NULL AND airline IS NOT NULL
    GROUP BY port_code, airline
)
GROUP BY port_code
