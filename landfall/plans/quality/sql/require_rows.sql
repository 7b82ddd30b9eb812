-- uses: load_warehouse
SELECT table_name, row_count
FROM load_warehouse
WHERE table_name IN ('immigration', 'demographic', 'airport_code', 'global_temperature')
