-- Requests whose directed route was never flown, noting a known reverse route.
WITH t AS (SELECT _id, nullif(upper(trim(Origin)), '') AS Origin, nullif(upper(trim(Dest)), '') AS Dest FROM prediction_tasks),
r AS (SELECT DISTINCT Origin, Dest FROM flights)
SELECT _id, Origin, Dest, EXISTS (SELECT 1 FROM r WHERE r.Origin = t.Dest AND r.Dest = t.Origin) AS reverse_known
FROM t WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.Origin = t.Origin AND r.Dest = t.Dest)
