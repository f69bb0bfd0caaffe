-- Responses shaped for the keyed store, one per request id, with integer delay, distance and class.
WITH m AS (SELECT partition, "offset", "timestamp" AS broker_time, value, try(decode(value)) AS s FROM request_messages),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS js FROM m),
d AS (SELECT *,
  CASE WHEN js IS NULL THEN 'not_json'
       WHEN json_type(js) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(js, '$.UUID') <> 'VARCHAR' OR js->>'$.UUID' = '', true) THEN 'missing_uuid'
       WHEN coalesce(json_type(js, '$.Carrier') <> 'VARCHAR' OR js->>'$.Carrier' = '', true)
         OR coalesce(json_type(js, '$.Origin') <> 'VARCHAR' OR js->>'$.Origin' = '', true)
         OR coalesce(json_type(js, '$.Dest') <> 'VARCHAR' OR js->>'$.Dest' = '', true)
         OR json_type(js, '$.FlightDate') IS NULL THEN 'missing_field'
       WHEN NOT coalesce(json_type(js, '$.FlightDate') = 'VARCHAR' AND regexp_full_match(js->>'$.FlightDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_cast(js->>'$.FlightDate' AS DATE) IS NOT NULL, false) THEN 'bad_date'
       WHEN coalesce(json_type(js, '$.DepDelay') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), true) THEN 'bad_delay'
       WHEN coalesce(json_type(js, '$.Distance') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), true) THEN 'missing_distance'
  END AS reason,
  CASE WHEN js IS NOT NULL AND json_type(js) = 'OBJECT' AND json_type(js, '$.UUID') = 'VARCHAR' AND js->>'$.UUID' <> ''
       THEN js->>'$.UUID' END AS any_uuid
  FROM j),
v AS (SELECT partition, "offset", broker_time, value, js->>'$.UUID' AS uuid, (CASE WHEN regexp_full_match((js->>'$.Timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches((js->>'$.Timestamp'), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN (js->>'$.Timestamp') ELSE (js->>'$.Timestamp') || 'Z' END AS TIMESTAMPTZ)) END) AS Timestamp,
             js->>'$.Carrier' AS Carrier, CAST(js->>'$.FlightDate' AS DATE) AS FlightDate, js->>'$.Origin' AS Origin,
             js->>'$.Dest' AS Dest, CAST(js->>'$.DepDelay' AS DOUBLE) AS DepDelay, CAST(js->>'$.Distance' AS DOUBLE) AS Distance
      FROM d WHERE reason IS NULL), f AS (SELECT uuid, arg_min(v, (broker_time, partition, "offset")) AS r FROM v GROUP BY uuid)
SELECT uuid, r.Origin AS Origin, r.Dest AS Dest, r.Carrier AS Carrier, r.Origin || '-' || r.Dest AS Route,
       CAST(isodow(r.FlightDate) AS INTEGER) AS DayOfWeek, CAST(dayofyear(r.FlightDate) AS INTEGER) AS DayOfYear,
       CAST(day(r.FlightDate) AS INTEGER) AS DayOfMonth, CAST(trunc(r.DepDelay) AS INTEGER) AS DepDelay,
       CAST(trunc(r.Distance) AS INTEGER) AS Distance, CAST((CASE WHEN r.DepDelay < -15 THEN 0.0 WHEN r.DepDelay < 0 THEN 1.0 WHEN r.DepDelay < 30 THEN 2.0 WHEN r.DepDelay >= 30 THEN 3.0 END)::DOUBLE AS INTEGER) AS Prediction,
       CAST(r.FlightDate AS TIMESTAMP) AS FlightDate, r.Timestamp AS Timestamp
FROM f
