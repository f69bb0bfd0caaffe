-- Tails that fly but are missing from the airplane registry.
SELECT TailNum, count(*) AS flights, count(DISTINCT Carrier) AS carriers FROM flights
WHERE TailNum IS NOT NULL AND TailNum NOT IN (SELECT TailNum FROM airplanes WHERE TailNum IS NOT NULL)
GROUP BY TailNum
