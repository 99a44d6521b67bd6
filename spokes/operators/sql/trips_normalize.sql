-- Trip fields with file year and month, short coordinate names and trimmed ids.
SELECT file_path, rec_index AS src_pos,
       CAST(split_part(file_path, '/', 1) AS INTEGER) AS year,
       CAST(split_part(file_path, '/', 2) AS INTEGER) AS month,
       started_at, duration,
       nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS start_station_id,
       start_station_name,
       start_station_latitude AS start_lat, start_station_longitude AS start_lon,
       nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS end_station_id,
       end_station_name,
       end_station_latitude AS end_lat, end_station_longitude AS end_lon
FROM trips
