-- Carriers ranked per month by the share of arrivals less than 15 minutes late.
WITH m AS (SELECT Year, Month, Carrier, count(*) AS arrived, count_if(ArrDelay < 15) AS on_time
           FROM flights WHERE ArrDelay IS NOT NULL GROUP BY ALL)
SELECT Year, Month, Carrier, arrived, on_time, on_time / arrived AS on_time_share,
       CAST(rank() OVER (PARTITION BY Year, Month ORDER BY on_time / arrived DESC, Carrier) AS INTEGER) AS rank
FROM m
