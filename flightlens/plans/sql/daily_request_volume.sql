-- Queued requests per UTC day and carrier; resubmitted forms count once.
WITH t AS (SELECT CAST((CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS DATE) AS day, nullif(upper(trim(Carrier)), '') AS Carrier, FlightDate, nullif(upper(trim(Origin)), '') AS Origin,
                  nullif(upper(trim(Dest)), '') AS Dest, FlightNum, DepDelay FROM prediction_tasks),
f AS (SELECT day, Carrier, FlightDate, Origin, Dest, FlightNum, DepDelay, count(*) AS n FROM t WHERE day IS NOT NULL GROUP BY ALL)
SELECT day, Carrier, sum(n)::BIGINT AS tasks, count(*) AS forms FROM f GROUP BY day, Carrier
