-- uses: converted_records
SELECT visa_type, age_band,
       count(*) FILTER (gender = 'F') AS female,
       count(*) FILTER (gender = 'M') AS male,
       count(*) FILTER (gender IS NULL OR gender NOT IN ('F', 'M')) AS other_gender,
       count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY visa_type) AS share
FROM (
    SELECT coalesce(usable_visa_type, 0) AS visa_type, upper(trim(gender, ' ')) AS gender,
           CASE WHEN i94bir BETWEEN 0 AND 120 THEN usable_age // 10 * 10 END AS age_band
    FROM converted_records
    WHERE delivery = 1 AND usable_cicid IS NOT NULL
)
GROUP BY visa_type, age_band
