-- The current records with a known arrival and a departure that is not before it.
-- uses: current_immigration_records
SELECT *, (departure_date::DATE - arrival_date::DATE)::INTEGER AS days
FROM current_immigration_records
WHERE '1000-01-01' NOT IN (arrival_date, departure_date) AND departure_date >= arrival_date
