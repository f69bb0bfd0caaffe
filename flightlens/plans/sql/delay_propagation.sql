-- How often a late arrival makes the airplane's next leg that day depart late, per carrier and month.
WITH l AS (SELECT TailNum, Carrier, FlightNum, Origin, Dest, Year, Month, DepDelay, ArrDelay, (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS day,
                  CAST((CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS TIMESTAMP) + (CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN
        CASE WHEN lpad(CRSDepTime, 4, '0') = '2400' THEN 1439
             WHEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) <= 59
             THEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) END END) * INTERVAL 1 MINUTE AS dep,
                  CAST((CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
      WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) AS TIMESTAMP) + (CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN
        CASE WHEN lpad(CRSArrTime, 4, '0') = '2400' THEN 1439
             WHEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) <= 59
             THEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) END END) * INTERVAL 1 MINUTE AS a
           FROM flights WHERE TailNum IS NOT NULL AND Cancelled <> 1),
k AS (SELECT *, CASE WHEN a < dep THEN a + INTERVAL 1 DAY ELSE a END AS arr FROM l
      WHERE day IS NOT NULL AND dep IS NOT NULL AND a IS NOT NULL),
p AS (SELECT *, lag(arr) OVER w AS prev_arr, lag(Dest) OVER w AS prev_dest, lag(ArrDelay) OVER w AS prev_arr_delay, CAST(row_number() OVER w AS INTEGER) AS leg
      FROM k WINDOW w AS (PARTITION BY TailNum, day ORDER BY dep, arr, Carrier NULLS FIRST, FlightNum NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST, DepDelay NULLS FIRST, ArrDelay NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST)),
q AS (SELECT * FROM p WHERE prev_arr IS NOT NULL AND prev_arr_delay IS NOT NULL AND DepDelay IS NOT NULL),
c AS (SELECT Carrier, Year, Month, count_if(prev_arr_delay >= 15) AS after_late,
             count_if(prev_arr_delay >= 15 AND DepDelay >= 15) AS late_after_late,
             count_if(prev_arr_delay < 15) AS after_on_time,
             count_if(prev_arr_delay < 15 AND DepDelay >= 15) AS late_after_on_time
      FROM q GROUP BY Carrier, Year, Month)
SELECT *, late_after_late / CASE WHEN after_late > 0 THEN after_late END AS rate_after_late,
       late_after_on_time / CASE WHEN after_on_time > 0 THEN after_on_time END AS rate_after_on_time
FROM c
