-- Minutes of delay by cause per carrier and month, with each cause's share.
WITH m AS (SELECT Carrier, Year, Month, count_if(coalesce(CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay) IS NOT NULL) AS delayed,
                  coalesce(sum(CarrierDelay), 0.0) AS CarrierDelay, coalesce(sum(WeatherDelay), 0.0) AS WeatherDelay, coalesce(sum(NASDelay), 0.0) AS NASDelay, coalesce(sum(SecurityDelay), 0.0) AS SecurityDelay, coalesce(sum(LateAircraftDelay), 0.0) AS LateAircraftDelay
           FROM flights GROUP BY Carrier, Year, Month)
SELECT Carrier, Year, Month, delayed, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay AS total_minutes,
       CarrierDelay / CASE WHEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay > 0 THEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay END AS CarrierDelay_share, WeatherDelay / CASE WHEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay > 0 THEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay END AS WeatherDelay_share, NASDelay / CASE WHEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay > 0 THEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay END AS NASDelay_share, SecurityDelay / CASE WHEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay > 0 THEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay END AS SecurityDelay_share, LateAircraftDelay / CASE WHEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay > 0 THEN CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay END AS LateAircraftDelay_share
FROM m
