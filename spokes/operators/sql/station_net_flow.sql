-- Per station and hour over all time: departures, arrivals, net inflow.
WITH b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), v AS (SELECT o, d, strftime(sl, '%Y-%m-%d') AS day, CAST(hour(sl) AS INTEGER) AS hour FROM b WHERE sl IS NOT NULL)
SELECT station_id, hour, sum(u) AS out_trips, sum(i) AS in_trips, sum(i) - sum(u) AS net
FROM (SELECT o AS station_id, hour, 0 AS i, 1 AS u FROM v WHERE o IS NOT NULL
      UNION ALL SELECT d, hour, 1, 0 FROM v WHERE d IS NOT NULL AND (o IS NULL OR o <> d))
GROUP BY station_id, hour
