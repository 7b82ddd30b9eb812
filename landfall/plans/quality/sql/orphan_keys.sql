-- uses: used_codes, clean_demographics, clean_airports, clean_temperature, clean_labels
WITH children AS (
    SELECT column_name AS child_column, code FROM used_codes
    UNION ALL SELECT 'city', city FROM clean_demographics
), parents AS (
    SELECT table_name, code FROM clean_labels
    UNION SELECT 'demographic', state_code FROM clean_demographics
    UNION SELECT 'airport_code', state FROM clean_airports
    UNION SELECT 'global_temperature', city FROM clean_temperature
)
SELECT child_column, parent_table,
       count(children.code) AS checked_rows,
       count(children.code) FILTER (parents.code IS NULL) AS orphan_rows,
       count(DISTINCT children.code) FILTER (parents.code IS NULL) AS orphan_values
FROM (VALUES ('addr_code', 'address_code'), ('addr_code', 'demographic'),
             ('addr_code', 'airport_code'), ('port_code', 'port_code'),
             ('citizenship_code', 'country_residence_code'),
             ('residence_code', 'country_residence_code'), ('arrival_mode', 'flight_mode'),
             ('visa_type', 'visatype'), ('arrival_flag', 'flag_meaning'),
             ('departure_flag', 'flag_meaning'), ('match_flag', 'flag_meaning'),
             ('city', 'global_temperature')) AS declared(child_column, parent_table)
LEFT JOIN children USING (child_column)
LEFT JOIN parents ON parents.table_name = parent_table AND parents.code = children.code
GROUP BY ALL
