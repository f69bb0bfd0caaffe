-- Null count of every flights column that has nulls.
SELECT "column", nulls FROM (
  UNPIVOT (SELECT count_if(Year IS NULL) AS Year, count_if(Month IS NULL) AS Month, count_if(DayofMonth IS NULL) AS DayofMonth,
                  count_if(DayOfWeek IS NULL) AS DayOfWeek, count_if(FlightDate IS NULL) AS FlightDate, count_if(Carrier IS NULL) AS Carrier,
                  count_if(TailNum IS NULL) AS TailNum, count_if(FlightNum IS NULL) AS FlightNum, count_if(Origin IS NULL) AS Origin,
                  count_if(Dest IS NULL) AS Dest, count_if(CRSDepTime IS NULL) AS CRSDepTime, count_if(DepTime IS NULL) AS DepTime,
                  count_if(DepDelay IS NULL) AS DepDelay, count_if(CRSArrTime IS NULL) AS CRSArrTime, count_if(ArrTime IS NULL) AS ArrTime,
                  count_if(ArrDelay IS NULL) AS ArrDelay, count_if(Cancelled IS NULL) AS Cancelled,
                  count_if(CancellationCode IS NULL) AS CancellationCode, count_if(Diverted IS NULL) AS Diverted,
                  count_if(CRSElapsedTime IS NULL) AS CRSElapsedTime, count_if(AirTime IS NULL) AS AirTime,
                  count_if(Distance IS NULL) AS Distance, count_if(CarrierDelay IS NULL) AS CarrierDelay,
                  count_if(WeatherDelay IS NULL) AS WeatherDelay, count_if(NASDelay IS NULL) AS NASDelay,
                  count_if(SecurityDelay IS NULL) AS SecurityDelay, count_if(LateAircraftDelay IS NULL) AS LateAircraftDelay
           FROM flights)
  ON COLUMNS(*) INTO NAME "column" VALUE nulls)
WHERE nulls > 0
