-- Flights per four-class arrival delay label; null delays form their own row.
SELECT (CASE WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0 WHEN ArrDelay < 30 THEN 2.0 WHEN ArrDelay >= 30 THEN 3.0 END)::DOUBLE AS ArrDelayBucket, count(*) AS flights FROM flights GROUP BY 1
