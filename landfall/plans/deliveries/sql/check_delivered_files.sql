-- uses: delivered_lines, delivered_headers
SELECT file_path,
       CASE WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN count(fields) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       count(fields) AS data_lines,
       count(*) FILTER (len(fields) < len(names)) AS short_lines,
       count(*) FILTER (len(fields) > len(names)) AS long_lines
FROM delivered_headers
LEFT JOIN (SELECT * FROM delivered_lines WHERE line_no > 1 AND line_text <> '') USING (file_path)
GROUP BY file_path, missing
