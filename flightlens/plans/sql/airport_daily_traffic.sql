-- Departures, arrivals and cancellations per airport and day.
WITH f AS (SELECT (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS day, Origin, Dest, Cancelled FROM flights),
e AS (SELECT Origin AS airport, day, 1 AS dep, 0 AS arr, CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END AS cx FROM f WHERE day IS NOT NULL
      UNION ALL
      SELECT Dest, day, 0, 1, CASE WHEN Cancelled = 1 AND Dest <> Origin THEN 1 ELSE 0 END FROM f WHERE day IS NOT NULL)
SELECT airport, day, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, sum(cx)::BIGINT AS cancelled
FROM e GROUP BY airport, day
