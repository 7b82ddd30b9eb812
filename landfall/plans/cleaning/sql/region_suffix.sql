SELECT iso_region AS delivered,
       CASE WHEN contains(iso_region, '-') THEN upper(split_part(iso_region, '-', 2))
            ELSE iso_region END AS cleaned,
       count(*) AS row_count
FROM raw_airport
GROUP BY iso_region
