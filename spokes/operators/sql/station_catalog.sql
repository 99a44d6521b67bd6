-- Station catalog: first-seen attributes (origin side wins) and trip counts.
WITH t AS (
  SELECT file_path, rec_index,
         nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         start_station_name, start_station_latitude, start_station_longitude,
         end_station_name, end_station_latitude, end_station_longitude
  FROM trips
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
), sides AS (
  SELECT 'origin' AS side, o AS id, start_station_name AS name, start_station_latitude AS lat,
         start_station_longitude AS lon, file_path, rec_index FROM t WHERE o IS NOT NULL
  UNION ALL
  SELECT 'dest', d, end_station_name, end_station_latitude, end_station_longitude, file_path, rec_index
  FROM t WHERE d IS NOT NULL
), summary AS (
  SELECT side, id,
         arg_min(name, (file_path, rec_index)) FILTER (WHERE name IS NOT NULL) AS name,
         arg_min(lat, (file_path, rec_index)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, (file_path, rec_index)) FILTER (WHERE lon IS NOT NULL) AS lon,
         count(*) AS trips
  FROM sides GROUP BY side, id
), catalog AS (
  SELECT coalesce(o.id, d.id) AS id,
         CASE WHEN o.id IS NOT NULL THEN o.name ELSE d.name END AS name,
         CASE WHEN o.id IS NOT NULL THEN o.lat ELSE d.lat END AS lat,
         CASE WHEN o.id IS NOT NULL THEN o.lon ELSE d.lon END AS lon,
         coalesce(o.trips, 0) AS trips_as_origin, coalesce(d.trips, 0) AS trips_as_dest,
         coalesce(o.trips, 0) + coalesce(d.trips, 0) AS total_trips
  FROM (SELECT * FROM summary WHERE side = 'origin') o
  FULL OUTER JOIN (SELECT * FROM summary WHERE side = 'dest') d ON o.id = d.id
)
SELECT id, name, lat, lon, trips_as_origin, trips_as_dest, total_trips FROM catalog
