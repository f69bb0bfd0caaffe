-- Routes whose recorded distance differs between flights, with the modal distance.
WITH v AS (SELECT Origin, Dest, Distance, count(*) AS n FROM flights WHERE Distance IS NOT NULL GROUP BY ALL)
SELECT Origin, Dest, min(Distance) AS min_distance, max(Distance) AS max_distance, count(*) AS "values",
       sum(n)::BIGINT AS flights, arg_max(Distance, (n, -Distance)) AS modal_distance
FROM v GROUP BY Origin, Dest HAVING count(*) >= 2
