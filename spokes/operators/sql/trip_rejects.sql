-- Records failing at least one rule, with the sorted rule names.
WITH t AS (
  SELECT file_path, rec_index, duration,
         nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d,
         try_cast(regexp_extract(started_at, '^(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}:\d{2}', 1) || ' ' ||
                  regexp_extract(started_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1)
                  AS TIMESTAMP) AS sl,
         start_station_latitude IS NULL OR start_station_longitude IS NULL
           OR end_station_latitude IS NULL OR end_station_longitude IS NULL AS no_coords,
         file_path IN (SELECT file_path FROM trip_files WHERE status = 'ok') AS file_ok
  FROM trips
), r AS (
  SELECT file_path, rec_index, list_filter([
           CASE WHEN duration < 0 THEN 'bad_duration' END,
           CASE WHEN sl IS NULL THEN 'bad_start' END,
           CASE WHEN NOT file_ok THEN 'file_not_ok' END,
           CASE WHEN no_coords THEN 'no_coordinates' END,
           CASE WHEN d IS NULL THEN 'no_destination' END,
           CASE WHEN duration IS NULL THEN 'no_duration' END,
           CASE WHEN o IS NULL THEN 'no_origin' END,
           CASE WHEN o IS NOT NULL AND o = d THEN 'round_trip' END], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT file_path, rec_index, reasons FROM r WHERE len(reasons) > 0
