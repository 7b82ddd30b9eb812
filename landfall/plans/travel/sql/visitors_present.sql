-- uses: finished_stays
SELECT addr_code, day,
       count(*) FILTER (arrival_date = day) AS arrived,
       count(*) FILTER (departure_date = day) AS departed,
       count(*) FILTER (arrival_date <= day AND departure_date > day) AS present
FROM (SELECT DISTINCT addr_code, unnest([arrival_date, departure_date]) AS day FROM finished_stays)
JOIN finished_stays USING (addr_code)
GROUP BY addr_code, day
