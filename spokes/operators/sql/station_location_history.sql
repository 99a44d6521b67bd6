-- Every location each trimmed station id was recorded at, at either end of a record.
WITH ends AS (
  SELECT split_part(file_path, '/', 1) || '-' || split_part(file_path, '/', 2) AS file_month,
         nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS id,
         start_station_latitude AS lat, start_station_longitude AS lon
  FROM trips
  UNION ALL
  SELECT split_part(file_path, '/', 1) || '-' || split_part(file_path, '/', 2),
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), ''), end_station_latitude, end_station_longitude
  FROM trips
)
SELECT id, lat, lon, min(file_month) AS first_month, max(file_month) AS last_month, count(*) AS ends
FROM ends WHERE id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY id, lat, lon
