-- Stations of the records kept by the per-pair Tukey filter: first non-null name,
-- lat and lon in file order per side; the origin side wins.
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
  SELECT 'origin' AS side, origin_id AS id, start_station_name AS name, start_station_latitude AS lat,
         start_station_longitude AS lon, file_path, rec_index FROM kept
  UNION ALL
  SELECT 'dest', dest_id, end_station_name, end_station_latitude, end_station_longitude, file_path, rec_index
  FROM kept
), summary AS (
  SELECT side, id,
         arg_min(name, (file_path, rec_index)) FILTER (WHERE name IS NOT NULL) AS name,
         arg_min(lat, (file_path, rec_index)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, (file_path, rec_index)) FILTER (WHERE lon IS NOT NULL) AS lon
  FROM sides GROUP BY side, id
)
SELECT coalesce(o.id, d.id) AS id,
       CASE WHEN o.id IS NOT NULL THEN o.name ELSE d.name END AS name,
       CASE WHEN o.id IS NOT NULL THEN o.lat ELSE d.lat END AS lat,
       CASE WHEN o.id IS NOT NULL THEN o.lon ELSE d.lon END AS lon
FROM (SELECT * FROM summary WHERE side = 'origin') o
FULL OUTER JOIN (SELECT * FROM summary WHERE side = 'dest') d ON o.id = d.id
