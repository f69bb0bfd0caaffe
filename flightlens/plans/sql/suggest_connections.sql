-- The shortest one-stop connection of every request whose route was never flown.
WITH asked AS (
  SELECT _id, nullif(upper(trim(Origin)), '') AS Origin, nullif(upper(trim(Dest)), '') AS Dest FROM prediction_tasks),
unserved AS (
  SELECT * FROM asked a WHERE Origin IS NOT NULL AND Dest IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.Origin = a.Origin AND f.Dest = a.Dest)),
routes AS (
  SELECT Origin, Dest, CAST(floor(avg(Distance) + 0.5) AS BIGINT) AS miles FROM flights
  WHERE Distance IS NOT NULL GROUP BY Origin, Dest),
stops AS (
  SELECT u._id, f.Dest AS via, f.miles AS first_miles, s.miles AS second_miles,
         row_number() OVER (PARTITION BY u._id ORDER BY f.miles + s.miles, f.Dest) AS choice,
         count(*) OVER (PARTITION BY u._id) AS options
  FROM unserved u JOIN routes f ON f.Origin = u.Origin JOIN routes s ON s.Origin = f.Dest AND s.Dest = u.Dest)
SELECT u._id, u.Origin, u.Dest, coalesce(options, 0) AS options, via, first_miles, second_miles
FROM unserved u LEFT JOIN stops s ON s._id = u._id AND s.choice = 1
