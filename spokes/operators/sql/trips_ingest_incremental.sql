-- Normalized records of files listed ok, with the start parsed as written.
SELECT file_path, rec_index AS src_pos,
       CAST(split_part(file_path, '/', 1) AS INTEGER) AS year,
       CAST(split_part(file_path, '/', 2) AS INTEGER) AS month,
       started_at,
       try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1)
                AS TIMESTAMP) AS started_local,
       duration,
       nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS start_station_id,
       start_station_name,
       start_station_latitude AS start_lat, start_station_longitude AS start_lon,
       nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS end_station_id,
       end_station_name,
       end_station_latitude AS end_lat, end_station_longitude AS end_lon
FROM trips
WHERE file_path IN (SELECT file_path FROM trip_files WHERE status = 'ok')
