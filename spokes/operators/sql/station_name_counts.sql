-- Departures per start station name as written, among trips with a duration.
SELECT start_station_name AS station_name, count(*) AS trip_count
FROM trips WHERE duration IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY start_station_name
