-- Monthly mean arrival delay per route with the change from the route's previous month with arrivals.
WITH m AS (SELECT Origin, Dest, Year, Month, count(*) AS arrived, avg(ArrDelay) AS mean_arr_delay
           FROM flights WHERE ArrDelay IS NOT NULL GROUP BY ALL)
SELECT *, mean_arr_delay - lag(mean_arr_delay) OVER (PARTITION BY Origin, Dest ORDER BY Year, Month) AS change FROM m
