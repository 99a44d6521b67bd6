-- Records, file months, trips with a duration and the duration range in minutes.
SELECT count(*) AS n_rows,
       count(DISTINCT split_part(file_path, '/', 1) || '/' || split_part(file_path, '/', 2)) AS n_months,
       count(duration) AS n_trips,
       count(DISTINCT CASE WHEN duration IS NOT NULL
             THEN split_part(file_path, '/', 1) || '/' || split_part(file_path, '/', 2) END) AS n_months_with_duration,
       min(duration) / 60.0 AS min_duration_min, max(duration) / 60.0 AS max_duration_min
FROM trips
