-- uses: clean_immigration, clean_airports, clean_labels
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT table_name, code AS key_value FROM clean_labels
    UNION ALL SELECT 'immigration', cicid::VARCHAR FROM clean_immigration
    UNION ALL SELECT 'airport_code', identifier FROM clean_airports
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
