-- Airline profiles paired with fleets, keeping airlines that have only one of the two.
WITH f AS (SELECT Carrier, coalesce(list_sort(list(DISTINCT TailNum) FILTER (WHERE TailNum IS NOT NULL)), []::VARCHAR[]) AS TailNumbers,
                  CAST(count(DISTINCT TailNum) AS INTEGER) AS FleetCount FROM flights GROUP BY Carrier)
SELECT coalesce(a.CarrierCode, f.Carrier) AS CarrierCode, a.Name, a.url, a.domain, a.logo_url, a.summary, f.TailNumbers, f.FleetCount
FROM airlines a FULL OUTER JOIN f ON a.CarrierCode = f.Carrier
