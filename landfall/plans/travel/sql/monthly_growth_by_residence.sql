-- uses: clean_immigration
WITH months AS (
    SELECT residence_code, date_trunc('month', arrival_date::DATE) AS first_day, count(*) AS n
    FROM clean_immigration
    WHERE arrival_date <> '1000-01-01'
    GROUP BY ALL
)
SELECT residence_code, strftime(this.first_day, '%Y-%m') AS month, this.n AS arrivals,
       coalesce(max(other.n) FILTER (other.first_day = this.first_day - INTERVAL 1 MONTH), 0)
           AS previous_month,
       coalesce(max(other.n) FILTER (other.first_day = this.first_day - INTERVAL 1 YEAR), 0)
           AS previous_year,
       (this.n - previous_year) / nullif(previous_year, 0) AS yearly_growth,
       (sum(other.n) FILTER (
           other.first_day BETWEEN date_trunc('year', this.first_day) AND this.first_day
       ))::BIGINT AS year_to_date
FROM months AS this JOIN months AS other USING (residence_code)
GROUP BY residence_code, this.first_day, this.n
