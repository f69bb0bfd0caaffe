-- Category indexes of the scorable requests; unseen values get the vocabulary size.
WITH feat AS (SELECT FlightNum, d AS FlightDate, CAST(isodow(d) AS INTEGER) AS DayOfWeek, CAST(day(d) AS INTEGER) AS DayOfMonth,
        CAST(dayofyear(d) AS INTEGER) AS DayOfYear, Carrier, Origin, Dest, Distance, DepDelay, ArrDelay, dep AS CRSDepTime,
        CASE WHEN arr < dep THEN arr + INTERVAL 1 DAY ELSE arr END AS CRSArrTime
 FROM (SELECT *, CAST(d AS TIMESTAMP) + (CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN
        CASE WHEN lpad(CRSDepTime, 4, '0') = '2400' THEN 1439
             WHEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) <= 59
             THEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) END END) * INTERVAL 1 MINUTE AS dep,
              CAST(d AS TIMESTAMP) + (CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN
        CASE WHEN lpad(CRSArrTime, 4, '0') = '2400' THEN 1439
             WHEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) <= 59
             THEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) END END) * INTERVAL 1 MINUTE AS arr
       FROM (SELECT *, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS d FROM flights WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL) WHERE d IS NOT NULL)),
cnt AS (SELECT 'Carrier' AS "column", Carrier AS value, count(*) AS count FROM feat GROUP BY 2
        UNION ALL SELECT 'Origin', Origin, count(*) FROM feat GROUP BY 2
        UNION ALL SELECT 'Dest', Dest, count(*) FROM feat GROUP BY 2
        UNION ALL SELECT 'Route', Origin || '-' || Dest, count(*) FROM feat GROUP BY 2),
vocab AS (SELECT "column", value, count, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) - 1 AS DOUBLE) AS "index",
                 count(*) OVER (PARTITION BY "column") AS n FROM cnt WHERE value IS NOT NULL), t AS (SELECT _id AS RequestId, (CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS Timestamp, nullif(upper(trim(Carrier)), '') AS Carrier, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS FlightDate,
       nullif(trim(FlightNum), '') AS FlightNum, nullif(upper(trim(Origin)), '') AS Origin, nullif(upper(trim(Dest)), '') AS Dest, (CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(trim(DepDelay) AS DOUBLE) END) AS DepDelay
       FROM prediction_tasks),
r AS (SELECT Origin, Dest, avg(Distance) AS Distance FROM flights WHERE Distance IS NOT NULL GROUP BY ALL),
p AS (SELECT t.*, r.Distance, CAST(dayofyear(t.FlightDate) AS INTEGER) AS DayOfYear, CAST(day(t.FlightDate) AS INTEGER) AS DayOfMonth,
             CAST(isodow(t.FlightDate) AS INTEGER) AS DayOfWeek
      FROM t LEFT JOIN r ON r.Origin = t.Origin AND r.Dest = t.Dest
      WHERE t.Carrier IS NOT NULL AND t.Origin IS NOT NULL AND t.Dest IS NOT NULL AND t.FlightDate IS NOT NULL
        AND t.DepDelay IS NOT NULL AND r.Distance IS NOT NULL),
sizes AS (SELECT DISTINCT "column", n FROM vocab)
SELECT p.RequestId,
  coalesce((SELECT "index" FROM vocab WHERE "column" = 'Carrier' AND value = p.Carrier), (SELECT n FROM sizes WHERE "column" = 'Carrier'))::DOUBLE AS Carrier_index,
  coalesce((SELECT "index" FROM vocab WHERE "column" = 'Origin' AND value = p.Origin), (SELECT n FROM sizes WHERE "column" = 'Origin'))::DOUBLE AS Origin_index,
  coalesce((SELECT "index" FROM vocab WHERE "column" = 'Dest' AND value = p.Dest), (SELECT n FROM sizes WHERE "column" = 'Dest'))::DOUBLE AS Dest_index,
  coalesce((SELECT "index" FROM vocab WHERE "column" = 'Route' AND value = p.Origin || '-' || p.Dest), (SELECT n FROM sizes WHERE "column" = 'Route'))::DOUBLE AS Route_index
FROM p
