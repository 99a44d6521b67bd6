-- Count, mean, sample std, extremes and exact quartiles per numeric column.
WITH t AS (
  SELECT CAST(duration AS DOUBLE) AS duration, start_station_latitude, start_station_longitude,
         end_station_latitude, end_station_longitude,
         CAST(split_part(file_path, '/', 1) AS DOUBLE) AS year,
         CAST(split_part(file_path, '/', 2) AS DOUBLE) AS month
  FROM trips
), long AS (
  UNPIVOT t ON duration, start_station_latitude, start_station_longitude, end_station_latitude,
              end_station_longitude, year, month INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY column_name
