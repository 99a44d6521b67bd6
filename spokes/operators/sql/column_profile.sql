-- Non-null and null counts of every trip column.
SELECT column_name, dtype, non_null, n - non_null AS nulls
FROM (
  SELECT count(*) AS n,
         count(file_path) AS c1, count(rec_index) AS c2, count(started_at) AS c3, count(ended_at) AS c4,
         count(duration) AS c5, count(start_station_id) AS c6, count(start_station_name) AS c7,
         count(start_station_latitude) AS c8, count(start_station_longitude) AS c9,
         count(end_station_id) AS c10, count(end_station_name) AS c11,
         count(end_station_latitude) AS c12, count(end_station_longitude) AS c13
  FROM trips
), LATERAL (VALUES
  ('file_path', 'string', c1), ('rec_index', 'bigint', c2), ('started_at', 'string', c3),
  ('ended_at', 'string', c4), ('duration', 'bigint', c5), ('start_station_id', 'string', c6),
  ('start_station_name', 'string', c7), ('start_station_latitude', 'double', c8),
  ('start_station_longitude', 'double', c9), ('end_station_id', 'string', c10),
  ('end_station_name', 'string', c11), ('end_station_latitude', 'double', c12),
  ('end_station_longitude', 'double', c13)) AS v(column_name, dtype, non_null)
