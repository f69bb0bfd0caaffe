-- Flights per stored calendar month.
SELECT Year, Month, count(*) AS total_flights FROM flights GROUP BY Year, Month ORDER BY Year, Month
