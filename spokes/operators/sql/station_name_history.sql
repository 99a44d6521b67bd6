-- Every name each trimmed station id was written with, at either end of a record.
WITH ends AS (
  SELECT split_part(file_path, '/', 1) || '-' || split_part(file_path, '/', 2) AS file_month,
         nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS id, start_station_name AS name
  FROM trips
  UNION ALL
  SELECT split_part(file_path, '/', 1) || '-' || split_part(file_path, '/', 2),
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), ''), end_station_name
  FROM trips
)
SELECT id, name, min(file_month) AS first_month, max(file_month) AS last_month, count(*) AS ends
FROM ends WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id, name
