-- uses: finished_stays
SELECT visatype, arrival_mode, count(*) AS stays, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.9) AS p90,
       quantile_cont(days, 0.99) AS p99, max(days) AS max_days
FROM finished_stays
GROUP BY visatype, arrival_mode
