-- All-time trips per directed pair of two known different stations with a usable start.
WITH b AS (
  SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS sl
  FROM trips
), v AS (SELECT o, d, strftime(sl, '%Y-%m-%d') AS day, CAST(hour(sl) AS INTEGER) AS hour FROM b WHERE sl IS NOT NULL)
SELECT o AS origin_id, d AS dest_id, o || '|' || d AS route_key, count(*) AS count
FROM v WHERE o IS NOT NULL AND d IS NOT NULL AND o <> d GROUP BY o, d
