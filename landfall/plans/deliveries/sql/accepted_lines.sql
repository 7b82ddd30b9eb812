-- The lines that can be loaded, with their fields as text and as numbers.
-- uses: delivered_lines, delivered_headers
SELECT delivered_lines.dataset, names, fields,
       list_transform(fields, lambda field: CASE
           WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(field AS DOUBLE))
           THEN try_cast(field AS DOUBLE) END) AS numbers
FROM delivered_lines JOIN delivered_headers USING (file_path)
WHERE line_no > 1 AND line_text <> '' AND len(missing) = 0 AND len(fields) <= len(names)
