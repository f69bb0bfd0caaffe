-- Each carrier's flown fleet broken down by normalised manufacturer.
WITH t AS (SELECT DISTINCT Carrier, TailNum FROM flights WHERE TailNum IS NOT NULL)
SELECT t.Carrier, upper(trim(a.Manufacturer)) AS Manufacturer, count(*) AS airplanes
FROM t LEFT JOIN airplanes a ON a.TailNum = t.TailNum GROUP BY 1, 2
