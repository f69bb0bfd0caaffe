-- Scheduled, cancelled and diverted flights per carrier and month.
SELECT Carrier, Year, Month, count(*) AS flights, count_if(Cancelled = 1) AS cancelled,
       count_if(Diverted = 1) AS diverted, count_if(Cancelled = 1) / count(*) AS cancel_rate
FROM flights GROUP BY Carrier, Year, Month
