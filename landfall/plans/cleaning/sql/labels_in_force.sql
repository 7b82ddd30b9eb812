-- The first row of each code.
-- uses: clean_labels
SELECT table_name, code, label
FROM clean_labels
QUALIFY row_number() OVER (PARTITION BY table_name, code ORDER BY row_no) = 1
