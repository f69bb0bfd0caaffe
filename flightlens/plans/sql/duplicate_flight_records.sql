-- Flight rows stored more than once, with their number of copies.
SELECT Carrier, FlightDate, FlightNum, Origin, Dest, CRSDepTime, copies FROM (
  SELECT *, count(*) AS copies FROM flights GROUP BY ALL) WHERE copies >= 2
