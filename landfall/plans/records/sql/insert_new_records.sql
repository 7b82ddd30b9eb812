-- uses: ranked_versions
SELECT arrival_year, arrival_month,
       count(*) FILTER (delivery = 1) AS rows_before,
       count(*) FILTER (delivery = 2) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT * FROM ranked_versions
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY delivery, standing) = 1
)
GROUP BY ALL
