-- Flights, flown legs, air minutes, distinct routes and carriers per airplane and month.
SELECT TailNum, Year, Month, count(*) AS flights, count(AirTime) AS flown, coalesce(sum(AirTime), 0.0) AS air_minutes,
       count(DISTINCT (Origin, Dest)) AS routes, count(DISTINCT Carrier) AS carriers
FROM flights WHERE TailNum IS NOT NULL GROUP BY TailNum, Year, Month
