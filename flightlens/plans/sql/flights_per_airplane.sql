-- Each tail's flight history as one sorted array of flight keys.
SELECT TailNum, list_sort(list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, 'Origin': Origin, 'Dest': Dest}), 'ASC', 'NULLS FIRST') AS Flights,
       count(*) AS FlightCount
FROM flights WHERE TailNum IS NOT NULL GROUP BY TailNum
