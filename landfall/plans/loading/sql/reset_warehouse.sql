-- uses: load_warehouse
SELECT table_name, row_count AS rows_before, false AS exists_after_drop, 0::BIGINT AS rows_after
FROM load_warehouse
