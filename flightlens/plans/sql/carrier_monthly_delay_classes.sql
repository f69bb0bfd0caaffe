-- Flights per carrier, month and four-class arrival delay label, with the class share.
WITH c AS (SELECT Carrier, Year, Month, (CASE WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0 WHEN ArrDelay < 30 THEN 2.0 WHEN ArrDelay >= 30 THEN 3.0 END)::DOUBLE AS ArrDelayBucket, count(*) AS flights
           FROM flights WHERE ArrDelay IS NOT NULL GROUP BY ALL)
SELECT *, flights / sum(flights) OVER (PARTITION BY Carrier, Year, Month) AS share FROM c
