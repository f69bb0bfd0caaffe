-- Every rejected message, and what it takes to mend it: a delay read from text, a distance looked up.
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
r AS (SELECT Origin, Dest, avg(Distance) AS Distance FROM flights WHERE Distance IS NOT NULL GROUP BY ALL),
x AS (SELECT d.partition, d."offset", d.reason, d.any_uuid,
             CASE WHEN regexp_full_match(trim(d.js->>'$.DepDelay'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') OR json_type(d.js, '$.DepDelay') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                  THEN try_cast(trim(d.js->>'$.DepDelay') AS DOUBLE) END AS DepDelay,
             coalesce(CASE WHEN json_type(d.js, '$.Distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(d.js->>'$.Distance' AS DOUBLE) END, r.Distance) AS Distance
      FROM d LEFT JOIN r ON r.Origin = d.js->>'$.Origin' AND r.Dest = d.js->>'$.Dest' WHERE d.reason IS NOT NULL),
y AS (SELECT *, reason IN ('bad_delay', 'missing_distance') AND DepDelay IS NOT NULL AND Distance IS NOT NULL AS recovered FROM x)
SELECT partition, "offset", reason, recovered, CASE WHEN recovered THEN any_uuid END AS uuid, CASE WHEN recovered THEN DepDelay END AS DepDelay,
       CASE WHEN recovered THEN Distance END AS Distance FROM y
