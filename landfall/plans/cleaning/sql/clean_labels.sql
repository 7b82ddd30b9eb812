-- The accepted rows of the six label sheets.
SELECT table_name,
       row_no,
       CASE WHEN numbered THEN try_cast(trim(code, ' ') AS INTEGER)::VARCHAR
            ELSE trim(code, ' ') END AS code,
       nullif(trim(caption, ' '), '') AS label
FROM label_sheets
JOIN (VALUES ('I94CIT & I94RES', 'country_residence_code', true),
             ('I94ADDR', 'address_code', false),
             ('I94PORT', 'port_code', false),
             ('I94MODE', 'flight_mode', true),
             ('I94VISA', 'visatype', true),
             ('Flags Meaning', 'flag_meaning', false)) AS mapped(sheet, table_name, numbered)
    USING (sheet)
WHERE trim(code, ' ') <> '' AND (NOT numbered OR regexp_full_match(trim(code, ' '), '[0-9]{1,9}'))
