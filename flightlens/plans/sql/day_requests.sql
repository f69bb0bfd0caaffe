-- Ids and parsed times of the requests made on the latest request day.
SELECT _id, (CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS Timestamp FROM prediction_tasks WHERE CAST((CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS DATE) = (SELECT max(CAST((CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN Timestamp ELSE Timestamp || 'Z' END AS TIMESTAMPTZ)) END) AS DATE)) FROM prediction_tasks)
