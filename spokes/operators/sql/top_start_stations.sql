-- The ten busiest departure names, ties by name.
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, station_name) AS INTEGER) AS rank, station_name, trip_count
FROM (SELECT start_station_name AS station_name, count(*) AS trip_count
      FROM trips WHERE duration IS NOT NULL AND start_station_name IS NOT NULL
      GROUP BY start_station_name)
QUALIFY rank <= 10
