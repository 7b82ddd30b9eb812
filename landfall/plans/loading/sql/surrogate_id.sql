-- uses: delivered_arrivals
SELECT 'immigration' AS table_name, count(*) AS row_count, count(*) AS id_count
FROM delivered_arrivals
