-- Registry entry and flight history summary of every airplane page view.
WITH v AS (SELECT view_id, TailNum FROM page_views WHERE page = 'airplane'),
h AS (SELECT TailNum, count(*) AS n, min((CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END)) AS first_date, max((CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END)) AS last_date FROM flights GROUP BY TailNum)
SELECT v.view_id, v.TailNum, a.TailNum IS NOT NULL AS registered, a.Owner, a.Manufacturer, a.Model, coalesce(h.n, 0) AS flight_count,
       h.first_date, h.last_date
FROM v LEFT JOIN airplanes a ON a.TailNum = v.TailNum LEFT JOIN h ON h.TailNum = v.TailNum
