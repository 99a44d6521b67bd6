-- Trips per directed pair and hour at year, month and day grain.
WITH b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), v AS (SELECT o, d, strftime(sl, '%Y-%m-%d') AS day, CAST(hour(sl) AS INTEGER) AS hour FROM b WHERE sl IS NOT NULL),
p AS (SELECT o || '|' || d AS route_key, day, hour FROM v WHERE o IS NOT NULL AND d IS NOT NULL AND o <> d),
g AS (SELECT 'year' AS grain, substr(day, 1, 4) AS period, route_key, hour FROM p
      UNION ALL SELECT 'month', substr(day, 1, 7), route_key, hour FROM p
      UNION ALL SELECT 'day', day, route_key, hour FROM p)
SELECT grain, period, route_key, hour, count(*) AS count FROM g GROUP BY grain, period, route_key, hour
