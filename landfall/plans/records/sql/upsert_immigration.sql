-- uses: ranked_versions
SELECT * EXCLUDE (delivery, standing),
       CASE WHEN delivery = 1 THEN 'kept'
            WHEN min(delivery) OVER (PARTITION BY cicid) = 1 THEN 'updated'
            ELSE 'inserted' END AS action
FROM ranked_versions
QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY standing, delivery) = 1
