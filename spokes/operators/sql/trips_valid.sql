-- Trips with a duration and all four coordinates, with duration in minutes.
SELECT file_path, rec_index,
       nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS start_station_id,
       nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS end_station_id,
       duration, duration / 60.0 AS duration_min,
       start_station_latitude AS start_lat, start_station_longitude AS start_lon,
       end_station_latitude AS end_lat, end_station_longitude AS end_lon
FROM trips
WHERE duration IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
