-- Number of matching flights of every logged flight search, by comparing each search with every flight.
WITH m AS (SELECT s.search_id, count(f.Carrier) AS total FROM flight_searches s LEFT JOIN flights f ON (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Carrier, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Carrier, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(f.Carrier, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Origin, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Origin, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(f.Origin, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Dest, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Dest, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(f.Dest, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.TailNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.TailNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(f.TailNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.FlightNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.FlightNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(f.FlightNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.FlightDate, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR coalesce((CASE WHEN regexp_full_match(trim(s.FlightDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(s.FlightDate) AS DATE)
      WHEN regexp_full_match(trim(s.FlightDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(s.FlightDate), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(s.FlightDate) ELSE trim(s.FlightDate) || 'Z' END AS TIMESTAMPTZ)) AS DATE) END) = (CASE WHEN regexp_full_match(f.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f.FlightDate AS DATE)
      WHEN regexp_full_match(f.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(f.FlightDate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN f.FlightDate ELSE f.FlightDate || 'Z' END AS TIMESTAMPTZ)) AS DATE) END), false)) GROUP BY s.search_id)
SELECT search_id, total, CASE WHEN total > 0 THEN ((total - 1) // 15) * 15 ELSE 0 END AS last_start FROM m
