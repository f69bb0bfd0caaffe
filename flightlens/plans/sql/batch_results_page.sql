-- The latest day's stand-in results with labels, newest first.
WITH t AS (SELECT _id AS RequestId, (CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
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
        AND t.DepDelay IS NOT NULL AND r.Distance IS NOT NULL), c AS (SELECT *, (CASE WHEN DepDelay < -15 THEN 0.0 WHEN DepDelay < 0 THEN 1.0 WHEN DepDelay < 30 THEN 2.0 WHEN DepDelay >= 30 THEN 3.0 END)::DOUBLE AS Prediction FROM p WHERE CAST(Timestamp AS DATE) = (SELECT max(CAST((CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS DATE)) FROM prediction_tasks))
SELECT CAST(row_number() OVER (ORDER BY Timestamp DESC, RequestId) AS INTEGER) AS position, RequestId, Timestamp, Carrier, FlightDate, Origin, Dest,
       Prediction, CASE Prediction WHEN 0 THEN 'Early (15+ Minutes Early)' WHEN 1 THEN 'Slightly Early (0-15 Minute Early)'
       WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)' WHEN 3 THEN 'Very Late (30+ Minutes Late)' END AS label
FROM c
