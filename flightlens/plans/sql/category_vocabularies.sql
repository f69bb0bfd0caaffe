-- Category indexes of Carrier, Origin, Dest and Route in the training rows, most frequent first.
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
                 count(*) OVER (PARTITION BY "column") AS n FROM cnt WHERE value IS NOT NULL)
SELECT "column", value, count, "index" FROM vocab
