-- Records per sorted list of null column names.
SELECT null_columns, count(*) AS rows
FROM (SELECT list_filter([
        CASE WHEN duration IS NULL THEN 'duration' END,
        CASE WHEN end_station_id IS NULL THEN 'end_station_id' END,
        CASE WHEN end_station_latitude IS NULL THEN 'end_station_latitude' END,
        CASE WHEN end_station_longitude IS NULL THEN 'end_station_longitude' END,
        CASE WHEN end_station_name IS NULL THEN 'end_station_name' END,
        CASE WHEN ended_at IS NULL THEN 'ended_at' END,
        CASE WHEN file_path IS NULL THEN 'file_path' END,
        CASE WHEN rec_index IS NULL THEN 'rec_index' END,
        CASE WHEN start_station_id IS NULL THEN 'start_station_id' END,
        CASE WHEN start_station_latitude IS NULL THEN 'start_station_latitude' END,
        CASE WHEN start_station_longitude IS NULL THEN 'start_station_longitude' END,
        CASE WHEN start_station_name IS NULL THEN 'start_station_name' END,
        CASE WHEN started_at IS NULL THEN 'started_at' END], lambda x: x IS NOT NULL) AS null_columns
      FROM trips)
GROUP BY null_columns
