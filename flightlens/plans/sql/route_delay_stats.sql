-- Volume, mean arrival delay, late share and cancellations per directed route.
SELECT Origin, Dest, count(*) AS flights, count(ArrDelay) AS arrived, avg(ArrDelay) AS mean_arr_delay,
       CASE WHEN count(ArrDelay) > 0 THEN count_if(ArrDelay >= 15) / count(ArrDelay) END AS late_share,
       count_if(Cancelled = 1) AS cancelled
FROM flights GROUP BY Origin, Dest
