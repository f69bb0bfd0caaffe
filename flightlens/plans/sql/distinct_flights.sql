-- Flight records with exact duplicates removed.
SELECT DISTINCT * FROM flights
