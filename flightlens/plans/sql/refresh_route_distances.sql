-- The route distance lookup: mean distance per directed route.
SELECT Origin, Dest, avg(Distance) AS Distance FROM flights WHERE Distance IS NOT NULL GROUP BY Origin, Dest
