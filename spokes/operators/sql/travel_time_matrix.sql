-- Minutes for every ordered pair of isochrone stations: 0 to itself, else the
-- pair's observed median / 60, else haversine distance / median speed / 60.
WITH t AS (
  SELECT file_path, rec_index, duration,
         nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS origin_id,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS dest_id,
         start_station_name, start_station_latitude, start_station_longitude,
         end_station_name, end_station_latitude, end_station_longitude
  FROM trips
  WHERE duration IS NOT NULL
    AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
), b AS (
  SELECT * FROM t WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND origin_id <> dest_id
), f AS (
  SELECT origin_id, dest_id, count(*) AS n,
         quantile_cont(duration, 0.25) AS q1, quantile_cont(duration, 0.75) AS q3
  FROM b GROUP BY origin_id, dest_id
), kept AS (
  SELECT b.* FROM b JOIN f USING (origin_id, dest_id)
  WHERE NOT (f.n >= 5 AND f.q3 > f.q1)
     OR (b.duration >= f.q1 - 1.5 * (f.q3 - f.q1) AND b.duration <= f.q3 + 1.5 * (f.q3 - f.q1))
), sides AS (
  SELECT 'origin' AS side, origin_id AS id, start_station_latitude AS lat,
         start_station_longitude AS lon, file_path, rec_index FROM kept
  UNION ALL
  SELECT 'dest', dest_id, end_station_latitude, end_station_longitude, file_path, rec_index FROM kept
), summary AS (
  SELECT side, id,
         arg_min(lat, (file_path, rec_index)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, (file_path, rec_index)) FILTER (WHERE lon IS NOT NULL) AS lon
  FROM sides GROUP BY side, id
), stations AS (
  SELECT coalesce(o.id, d.id) AS id,
         CASE WHEN o.id IS NOT NULL THEN o.lat ELSE d.lat END AS lat,
         CASE WHEN o.id IS NOT NULL THEN o.lon ELSE d.lon END AS lon
  FROM (SELECT * FROM summary WHERE side = 'origin') o
  FULL OUTER JOIN (SELECT * FROM summary WHERE side = 'dest') d ON o.id = d.id
), medians AS (
  SELECT origin_id, dest_id, quantile_cont(duration, 0.5) AS duration_sec FROM kept GROUP BY origin_id, dest_id
), speeds AS (
  SELECT CASE WHEN duration <> 0 THEN km / duration WHEN km > 0 THEN CAST('Infinity' AS DOUBLE) END AS speed
  FROM (SELECT duration,
               2 * 6371.0 * asin(sqrt(pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
                 + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
                 * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2))) AS km
        FROM kept)
), ranked AS (
  SELECT speed, row_number() OVER (ORDER BY speed) - 1 AS r, count(*) OVER () AS n
  FROM speeds WHERE speed IS NOT NULL
), speed AS (
  SELECT avg(speed) AS v FROM ranked WHERE r IN ((n - 1) // 2, n // 2)
), pairs AS (
  SELECT o.id AS origin_id, d.id AS dest_id,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(d.lat) - radians(o.lat)) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(o.lon)) / 2), 2))) AS km
  FROM stations o, stations d
)
SELECT p.origin_id, p.dest_id,
       CASE WHEN p.origin_id = p.dest_id THEN 0.0
            WHEN m.duration_sec IS NOT NULL THEN m.duration_sec / 60.0
            WHEN s.v IS NOT NULL AND s.v <> 0 AND isfinite(s.v) THEN p.km / s.v / 60.0 END AS minutes,
       CASE WHEN p.origin_id = p.dest_id THEN 'self'
            WHEN m.duration_sec IS NOT NULL THEN 'observed' ELSE 'estimated' END AS source
FROM pairs p LEFT JOIN medians m USING (origin_id, dest_id) CROSS JOIN speed s
