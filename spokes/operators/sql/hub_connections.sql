-- Observed pairs touching one of the 50 hubs, both ends in the catalog.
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
),
pc AS (
  SELECT o AS origin_id, d AS dest_id, count(*) AS count
  FROM (SELECT nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
               nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d FROM trips)
  WHERE o IS NOT NULL AND d IS NOT NULL AND o <> d GROUP BY o, d
), hubs AS (
  SELECT id FROM catalog ORDER BY total_trips DESC, length(id), id LIMIT 50
), hc AS (
  SELECT h.id AS hub_id, p.origin_id, p.dest_id, p.count
  FROM pc p JOIN hubs h ON h.id = p.origin_id OR h.id = p.dest_id
  WHERE p.origin_id IN (SELECT id FROM catalog) AND p.dest_id IN (SELECT id FROM catalog)
), top AS (
  SELECT hub_id, CAST(row_number() OVER (PARTITION BY hub_id ORDER BY count DESC, origin_id, dest_id) AS INTEGER) AS rank,
         origin_id, dest_id, count
  FROM hc QUALIFY rank <= 20
), cand AS (
  SELECT origin_id, dest_id FROM top UNION SELECT dest_id, origin_id FROM top
), freq AS (
  SELECT c.origin_id, c.dest_id, coalesce(f.count, 0) + coalesce(r.count, 0) AS freq
  FROM cand c LEFT JOIN pc f ON f.origin_id = c.origin_id AND f.dest_id = c.dest_id
  LEFT JOIN pc r ON r.origin_id = c.dest_id AND r.dest_id = c.origin_id
), plan AS (
  SELECT CAST(row_number() OVER (ORDER BY freq DESC, origin_id, dest_id) AS INTEGER) AS rank, origin_id, dest_id, freq
  FROM freq QUALIFY rank <= 1001
)
SELECT hub_id, origin_id, dest_id, count FROM hc
