-- uses: delivered_lines, delivered_headers
SELECT dataset, column_name,
       CASE WHEN value_count = 0 OR non_numeric > 0 THEN 'string'
            WHEN whole THEN 'bigint' ELSE 'double' END AS inferred_type,
       value_count, non_numeric
FROM (
    SELECT header.dataset, column_name,
           count(fields[place]) AS value_count,
           count(*) FILTER (NOT regexp_full_match(
               fields[place], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
           )) AS non_numeric,
           bool_and(regexp_full_match(fields[place], ' *[+-]?[0-9]{1,18} *')) AS whole
    FROM (
        SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM delivered_headers
    ) AS header
    LEFT JOIN delivered_lines AS line
        ON line.file_path = header.file_path AND line_no > 1 AND len(fields) <= len(names)
    WHERE column_name IS NOT NULL
    GROUP BY ALL
)
