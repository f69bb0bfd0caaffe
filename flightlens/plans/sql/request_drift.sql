-- Per feature, how far the value shares of the requests are from those of the training rows.
WITH typed AS (
  SELECT 1 AS asked, nullif(upper(trim(Carrier)), '') AS Carrier, nullif(upper(trim(Origin)), '') AS Origin,
         nullif(upper(trim(Dest)), '') AS Dest,
         CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(trim(DepDelay) AS DOUBLE) END AS delay
  FROM prediction_tasks
  UNION ALL
  SELECT 0, Carrier, Origin, Dest, CASE WHEN NOT isnan(DepDelay) THEN DepDelay END FROM flights
  WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL AND try_cast(substr(FlightDate, 1, 10) AS DATE) IS NOT NULL),
pairs AS (
  SELECT asked, 'Carrier' AS feature, Carrier AS value FROM typed
  UNION ALL SELECT asked, 'Origin', Origin FROM typed
  UNION ALL SELECT asked, 'Dest', Dest FROM typed
  UNION ALL SELECT asked, 'Route', Origin || '-' || Dest FROM typed
  UNION ALL SELECT asked, 'DepDelay', CASE WHEN delay < -15 THEN '0' WHEN delay < 0 THEN '1' WHEN delay < 30 THEN '2' WHEN delay >= 30 THEN '3' END FROM typed),
counts AS (
  SELECT feature, value, sum(asked) AS asked, sum(1 - asked) AS trained FROM pairs WHERE value IS NOT NULL GROUP BY feature, value),
shares AS (
  SELECT *, asked / nullif(sum(asked) OVER (PARTITION BY feature), 0) AS a, trained / nullif(sum(trained) OVER (PARTITION BY feature), 0) AS t
  FROM counts)
SELECT feature, CAST(sum(asked) AS BIGINT) AS requests, CAST(sum(CASE WHEN trained = 0 THEN asked ELSE 0 END) AS BIGINT) AS unseen,
       sum(abs(a - t)) / 2 AS drift
FROM shares GROUP BY feature
