-- The flights of the route of every route page view on its day, in departure order.
WITH v AS (SELECT view_id, Origin, Dest, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS d FROM page_views WHERE page = 'route'),
m AS (SELECT v.view_id, f.*, CAST(row_number() OVER (PARTITION BY v.view_id ORDER BY f.DepTime NULLS FIRST, f.ArrTime NULLS FIRST,
             f.Carrier NULLS LAST, f.FlightNum NULLS LAST, f.TailNum NULLS LAST, f.CRSDepTime NULLS LAST, f.DepDelay NULLS LAST, f.ArrDelay NULLS LAST) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY v.view_id) AS flight_count
      FROM v JOIN flights f ON f.Origin = v.Origin AND f.Dest = v.Dest AND (CASE WHEN regexp_full_match(f.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f.FlightDate AS DATE)
      WHEN regexp_full_match(f.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(f.FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN f.FlightDate ELSE f.FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) = v.d)
SELECT v.view_id, m.position, coalesce(m.flight_count, 0) AS flight_count, m.Carrier, m.FlightNum, m.TailNum, m.CRSDepTime, m.DepTime,
       m.ArrTime, m.DepDelay, m.ArrDelay
FROM v LEFT JOIN m ON m.view_id = v.view_id
