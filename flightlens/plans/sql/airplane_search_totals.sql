-- Number of matching airplanes of every logged airplane search.
SELECT s.search_id, count(a.TailNum) AS total FROM airplane_searches s LEFT JOIN airplanes a ON (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.TailNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.TailNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.TailNum, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Owner, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Owner, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.Owner, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.OwnerState, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.OwnerState, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.OwnerState, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Manufacturer, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Manufacturer, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.Manufacturer, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Model, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.Model, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.Model, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.ManufacturerYear, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.ManufacturerYear, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.ManufacturerYear, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.SerialNumber, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.SerialNumber, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.SerialNumber, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.EngineManufacturer, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.EngineManufacturer, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.EngineManufacturer, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) AND (len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.EngineModel, '')), '[^\p{L}\p{N}]+'), lambda t: t <> ''))) = 0 OR len(list_intersect(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(s.EngineModel, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')), list_distinct(list_filter(regexp_split_to_array(lower(coalesce(a.EngineModel, '')), '[^\p{L}\p{N}]+'), lambda t: t <> '')))) > 0) GROUP BY s.search_id
