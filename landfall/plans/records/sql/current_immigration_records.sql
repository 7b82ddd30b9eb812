-- uses: ranked_versions
SELECT * EXCLUDE (delivery, standing)
FROM ranked_versions
WHERE delivery = 1
QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY standing) = 1
