-- Typed form fields of every queued request.
SELECT _id, (CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS Timestamp, nullif(upper(trim(Carrier)), '') AS Carrier, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS FlightDate,
       nullif(upper(trim(Origin)), '') AS Origin, nullif(upper(trim(Dest)), '') AS Dest, nullif(trim(FlightNum), '') AS FlightNum, (CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(trim(DepDelay) AS DOUBLE) END) AS DepDelay
FROM prediction_tasks
