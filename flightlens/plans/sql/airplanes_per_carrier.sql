-- Each carrier with the sorted distinct tails it flew and its fleet size.
SELECT Carrier, coalesce(list_sort(list(DISTINCT TailNum) FILTER (WHERE TailNum IS NOT NULL)), []::VARCHAR[]) AS TailNumbers,
       CAST(count(DISTINCT TailNum) AS INTEGER) AS FleetCount
FROM flights GROUP BY Carrier
