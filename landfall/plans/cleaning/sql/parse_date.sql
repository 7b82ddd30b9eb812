SELECT dt AS delivered,
       CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt[1:4] <> '0000'
                 AND try_cast(dt AS DATE) IS NOT NULL
            THEN dt ELSE '1000-01-01' END AS cleaned,
       count(*) AS row_count
FROM raw_temperature
GROUP BY dt
