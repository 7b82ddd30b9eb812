-- uses: arrivals_with_state
SELECT port_code, state_code, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS port_share,
       count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS state_share
FROM arrivals_with_state
WHERE port_code IS NOT NULL
GROUP BY port_code, state_code
