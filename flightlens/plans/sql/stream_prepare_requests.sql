-- Every web request: prepared with route distance and calendar fields, or only the first field that is missing.
WITH t AS (SELECT _id AS RequestId, (CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS Timestamp, nullif(upper(trim(Carrier)), '') AS Carrier, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS FlightDate,
       nullif(trim(FlightNum), '') AS FlightNum, nullif(upper(trim(Origin)), '') AS Origin, nullif(upper(trim(Dest)), '') AS Dest, (CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(trim(DepDelay) AS DOUBLE) END) AS DepDelay
       FROM prediction_tasks),
r AS (SELECT Origin, Dest, avg(Distance) AS Distance FROM flights WHERE Distance IS NOT NULL GROUP BY ALL),
p AS (SELECT t.*, r.Distance, CAST(dayofyear(t.FlightDate) AS INTEGER) AS DayOfYear, CAST(day(t.FlightDate) AS INTEGER) AS DayOfMonth,
             CAST(isodow(t.FlightDate) AS INTEGER) AS DayOfWeek,
             CASE WHEN t.Carrier IS NULL THEN 'Carrier' WHEN t.Origin IS NULL THEN 'Origin' WHEN t.Dest IS NULL THEN 'Dest'
                  WHEN t.FlightDate IS NULL THEN 'FlightDate' WHEN t.DepDelay IS NULL THEN 'DepDelay' WHEN r.Distance IS NULL THEN 'Distance' END AS reason
      FROM t LEFT JOIN r ON r.Origin = t.Origin AND r.Dest = t.Dest)
SELECT RequestId, Timestamp, Carrier, FlightDate, FlightNum, Origin, Dest, DepDelay, Distance, DayOfYear, DayOfMonth, DayOfWeek, reason FROM p WHERE reason IS NULL
UNION ALL
SELECT RequestId, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, reason FROM p WHERE reason IS NOT NULL
