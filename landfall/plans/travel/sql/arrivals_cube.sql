-- uses: clean_immigration
SELECT grouping(arrival_year, addr_code, visa_type, arrival_mode)::INTEGER AS level,
       arrival_year, addr_code, visa_type, arrival_mode, count(*) AS arrivals,
       count(DISTINCT admision_num) FILTER (admision_num > 0) AS admissions
FROM clean_immigration
GROUP BY CUBE (arrival_year, addr_code, visa_type, arrival_mode)
HAVING count(*) > 0
