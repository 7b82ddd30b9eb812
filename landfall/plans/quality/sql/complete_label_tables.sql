-- uses: used_codes, labels_in_force
SELECT table_name, code,
       CASE WHEN listed.code IS NULL THEN 'Unknown' ELSE label END AS label,
       listed.code IS NULL AS placeholder,
       coalesce(uses, 0) AS uses
FROM labels_in_force AS listed
FULL JOIN (SELECT table_name, code, count(*) AS uses FROM used_codes GROUP BY ALL)
    USING (table_name, code)
