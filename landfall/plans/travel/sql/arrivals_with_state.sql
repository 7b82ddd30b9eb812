-- The arrivals that name a destination, with 99 for an unlisted one.
-- uses: clean_immigration, clean_labels
SELECT *, CASE WHEN addr_code IN (SELECT code FROM clean_labels WHERE table_name = 'address_code')
               THEN addr_code ELSE '99' END AS state_code
FROM clean_immigration
WHERE addr_code IS NOT NULL
