-- The flight named by every flight page view, first by schedule when several qualify.
WITH v AS (SELECT view_id, Carrier, FlightNum, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS d FROM page_views WHERE page = 'flight'),
m AS (SELECT v.view_id, f.*, row_number() OVER (PARTITION BY v.view_id ORDER BY f.CRSDepTime NULLS LAST, f.Origin NULLS LAST,
             f.Dest NULLS LAST, f.TailNum NULLS LAST, f.DepTime NULLS LAST, f.ArrTime NULLS LAST, f.DepDelay NULLS LAST, f.ArrDelay NULLS LAST) AS rn
      FROM v JOIN flights f ON f.Carrier = v.Carrier AND f.FlightNum = v.FlightNum AND (CASE WHEN regexp_full_match(f.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f.FlightDate AS DATE)
      WHEN regexp_full_match(f.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(f.FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN f.FlightDate ELSE f.FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) = v.d)
SELECT v.view_id, m.view_id IS NOT NULL AS found, m.Origin, m.Dest, m.TailNum, m.CRSDepTime, m.DepTime, m.ArrTime, m.DepDelay, m.ArrDelay
FROM v LEFT JOIN m ON m.view_id = v.view_id AND m.rn = 1
