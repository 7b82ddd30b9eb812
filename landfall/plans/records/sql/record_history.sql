-- uses: ranked_versions
WITH daily AS (
    SELECT * FROM ranked_versions
    QUALIFY row_number() OVER (PARTITION BY cicid, log_date ORDER BY standing) = 1
), changed AS (
    SELECT * FROM daily
    WINDOW filings AS (PARTITION BY cicid ORDER BY log_date)
    QUALIFY lag(addr_code) OVER filings IS DISTINCT FROM addr_code
         OR lag(departure_date) OVER filings IS DISTINCT FROM departure_date
         OR lag(date_allowed_stay) OVER filings IS DISTINCT FROM date_allowed_stay
)
SELECT cicid, (row_number() OVER changes)::INTEGER AS version, addr_code, departure_date,
       date_allowed_stay, log_date AS valid_from, lead(log_date) OVER changes AS valid_to
FROM changed
WINDOW changes AS (PARTITION BY cicid ORDER BY log_date)
