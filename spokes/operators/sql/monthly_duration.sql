-- Mean and count of non-null durations per file month.
SELECT year, month, printf('%04d-%02d', year, month) AS year_month,
       avg(duration) AS avg_trip_seconds, avg(duration) / 60.0 AS avg_duration_min,
       count(duration) AS trip_count
FROM (SELECT CAST(split_part(file_path, '/', 1) AS INTEGER) AS year,
             CAST(split_part(file_path, '/', 2) AS INTEGER) AS month, duration
      FROM trips WHERE duration IS NOT NULL)
GROUP BY year, month
