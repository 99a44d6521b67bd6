-- Trips out of and into each station per hour at year, month and day grain.
WITH b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), v AS (SELECT o, d, strftime(sl, '%Y-%m-%d') AS day, CAST(hour(sl) AS INTEGER) AS hour FROM b WHERE sl IS NOT NULL),
legs AS (SELECT o AS station_id, 'out' AS direction, day, hour FROM v WHERE o IS NOT NULL
         UNION ALL
         SELECT d, 'in', day, hour FROM v WHERE d IS NOT NULL AND (o IS NULL OR o <> d)),
g AS (SELECT 'year' AS grain, substr(day, 1, 4) AS period, station_id, direction, hour FROM legs
      UNION ALL SELECT 'month', substr(day, 1, 7), station_id, direction, hour FROM legs
      UNION ALL SELECT 'day', day, station_id, direction, hour FROM legs)
SELECT grain, period, station_id, direction, hour, count(*) AS count
FROM g GROUP BY grain, period, station_id, direction, hour
