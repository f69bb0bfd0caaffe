-- The ten longest directed routes by mean distance, ties by Origin then Dest.
WITH r AS (SELECT Origin, Dest, avg(Distance) AS Distance FROM flights WHERE Distance IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY Distance DESC, Origin, Dest) AS INTEGER) AS rank, Origin, Dest, Distance
FROM r ORDER BY Distance DESC, Origin, Dest LIMIT 10
