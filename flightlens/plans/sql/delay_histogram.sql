-- Weather delays in labelled half-open bins, empty bins included.
WITH b AS (SELECT * FROM (VALUES (1, '0-15', 0, 15), (2, '15-30', 15, 30), (3, '30-60', 30, 60),
                                  (4, '60-120', 60, 120), (5, '120-240', 120, 240), (6, '240+', 240, NULL)) t(i, label, lo, hi))
SELECT label, (SELECT count(*) FROM flights WHERE WeatherDelay >= lo AND (hi IS NULL OR WeatherDelay < hi)) AS value
FROM b ORDER BY i
