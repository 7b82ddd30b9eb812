-- Every file that should have a header, with its column names and the required ones it lacks.
-- uses: delivered_lines
SELECT file_path, dataset, coalesce(fields, []) AS names,
       list_sort(list_filter(required, lambda name: NOT list_contains(coalesce(fields, []), name)))
           AS missing
FROM (SELECT DISTINCT file_path, dataset FROM delivered_lines)
LEFT JOIN (SELECT file_path, fields FROM delivered_lines WHERE line_no = 1) USING (file_path)
JOIN (VALUES
    ('immigration', ['cicid', 'i94yr', 'i94mon', 'i94cit', 'i94res', 'i94port', 'arrdate',
                     'i94mode', 'i94addr', 'depdate', 'i94bir', 'i94visa', 'count', 'dtadfile',
                     'visapost', 'occup', 'entdepa', 'entdepd', 'entdepu', 'matflag', 'biryear',
                     'dtaddto', 'gender', 'insnum', 'airline', 'admnum', 'fltno', 'visatype']),
    ('demographic', ['City', 'State', 'State Code']),
    ('airport', ['continent', 'iata_code', 'iso_country', 'iso_region'])
) AS datasets(dataset, required) USING (dataset)
