-- Profile and fleet size of every airline page view.
WITH v AS (SELECT view_id, Carrier FROM page_views WHERE page = 'airline'),
f AS (SELECT Carrier, CAST(count(DISTINCT TailNum) AS INTEGER) AS FleetCount FROM flights GROUP BY Carrier)
SELECT v.view_id, v.Carrier, a.Name, a.url, f.FleetCount
FROM v LEFT JOIN airlines a ON a.CarrierCode = v.Carrier LEFT JOIN f ON f.Carrier = v.Carrier
