-- Registered airplanes per manufacturer, ignoring case and padding.
SELECT upper(trim(Manufacturer)) AS Manufacturer, count(*) AS Total FROM airplanes
WHERE Manufacturer IS NOT NULL GROUP BY 1 ORDER BY Total DESC, Manufacturer
