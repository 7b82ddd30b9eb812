-- uses: used_codes, labels_in_force
SELECT column_name, orphan.code, min(listed.code) AS listed_code, min(label) AS label,
       count(*) AS row_count
FROM (FROM used_codes ANTI JOIN labels_in_force USING (table_name, code)) AS orphan
JOIN labels_in_force AS listed USING (table_name)
WHERE trim(orphan.code, ' ') <> ''
  AND ltrim(upper(trim(orphan.code, ' ')), '0') = ltrim(upper(listed.code), '0')
GROUP BY column_name, orphan.code
HAVING count(DISTINCT listed.code) = 1
