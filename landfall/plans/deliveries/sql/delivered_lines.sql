-- Every archived line with its unquoted fields; an empty field is null.
SELECT file_path, line_no, line_text, dataset,
       list_transform(
           regexp_extract_all(mark || line_text, mark || '("(?:[^"]|"")*"|[^' || mark || ']*)', 1),
           lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                                     ELSE field END, '')) AS fields
FROM (
    SELECT *, split_part(file_path, '/', 1) AS dataset,
           CASE WHEN file_path LIKE 'demographic/%' THEN ';' ELSE ',' END AS mark
    FROM csv_lines
    WHERE contains(file_path, '/')
)
