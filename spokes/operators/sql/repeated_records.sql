-- Per file month: records, and records that repeat an earlier record of the same file
-- (every field equal except the record position).
WITH copies AS (
  SELECT file_path, count(*) AS n
  FROM trips
  GROUP BY file_path, started_at, ended_at, duration, start_station_id, start_station_name,
           start_station_latitude, start_station_longitude, end_station_id, end_station_name,
           end_station_latitude, end_station_longitude
)
SELECT TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) AS year,
       TRY_CAST(split_part(file_path, '/', 2) AS INTEGER) AS month,
       sum(n) AS records, sum(n - 1) AS repeated
FROM copies GROUP BY 1, 2
