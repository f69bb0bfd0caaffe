-- Flights with both scheduled times per route, and how many arrive the next day.
WITH p AS (SELECT Origin, Dest, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS d, (CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN
        CASE WHEN lpad(CRSDepTime, 4, '0') = '2400' THEN 1439
             WHEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) <= 59
             THEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) END END) AS dm, (CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN
        CASE WHEN lpad(CRSArrTime, 4, '0') = '2400' THEN 1439
             WHEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) <= 59
             THEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) END END) AS am FROM flights)
SELECT Origin, Dest, count(*) AS scheduled, count_if(am < dm) AS overnight
FROM p WHERE d IS NOT NULL AND dm IS NOT NULL AND am IS NOT NULL GROUP BY Origin, Dest
