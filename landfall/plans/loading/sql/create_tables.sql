-- uses: load_warehouse
SELECT table_name,
       row_count * (table_name = 'immigration')::INTEGER AS row_count,
       id_count * (table_name = 'immigration')::INTEGER AS id_count
FROM load_warehouse
