-- Minutes of each leg's late-aircraft delay that the previous leg and the turnaround explain.
WITH days AS (
  SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE)
                 ELSE CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                                                         THEN FlightDate ELSE FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END AS d,
         CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN replace(lpad(CRSDepTime, 4, '0'), '2400', '2359') END AS dc,
         CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN replace(lpad(CRSArrTime, 4, '0'), '2400', '2359') END AS ac
  FROM rotation_legs),
clocks AS (
  SELECT *, CASE WHEN dc[1:2] <= '23' AND dc[3:4] <= '59'
                 THEN CAST(d AS TIMESTAMP) + (CAST(dc[1:2] AS INT) * 60 + CAST(dc[3:4] AS INT)) * INTERVAL 1 MINUTE END AS dep,
         CASE WHEN ac[1:2] <= '23' AND ac[3:4] <= '59'
              THEN CAST(d AS TIMESTAMP) + (CAST(ac[1:2] AS INT) * 60 + CAST(ac[3:4] AS INT)) * INTERVAL 1 MINUTE END AS a
  FROM days),
legs AS (
  SELECT record_id, TailNum, Origin, Dest, Cancelled, dep, CASE WHEN a < dep THEN a + INTERVAL 1 DAY ELSE a END AS arr,
         CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END AS ArrDelay,
         CASE WHEN NOT isnan(LateAircraftDelay) THEN LateAircraftDelay END AS late_min
  FROM clocks),
arrivals AS (
  SELECT TailNum, arr, max(record_id) AS previous_id FROM legs
  WHERE Cancelled = 0 AND TailNum IS NOT NULL AND arr IS NOT NULL GROUP BY TailNum, arr),
late AS (
  SELECT l.record_id, l.late_min, a.previous_id, p.ArrDelay AS previous_delay,
         date_diff('minute', a.arr, l.dep) AS turnaround_min, coalesce(p.Dest = l.Origin, false) AS connects
  FROM (SELECT * FROM legs WHERE late_min > 0) l
  ASOF LEFT JOIN arrivals a ON l.TailNum = a.TailNum AND l.dep > a.arr
  LEFT JOIN legs p ON p.record_id = a.previous_id),
explained AS (
  SELECT record_id, late_min, previous_id, previous_delay, turnaround_min,
         CASE WHEN connects AND previous_delay IS NOT NULL
              THEN least(late_min, greatest(0, previous_delay - turnaround_min)) ELSE 0 END AS explained_min
  FROM late)
SELECT * FROM explained
