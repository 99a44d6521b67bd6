-- Haversine distance (radius 6371 km) and straight-line speed per trip.
SELECT file_path, rec_index, duration, dist AS dist_km,
       CASE WHEN duration <> 0 THEN dist / duration
            WHEN dist > 0 THEN 'Infinity'::DOUBLE END AS speed_km_per_sec
FROM (SELECT file_path, rec_index, duration,
             2 * 6371.0 * asin(sqrt(pow(sin(radians(end_station_latitude - start_station_latitude) / 2), 2)
               + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
               * pow(sin(radians(end_station_longitude - start_station_longitude) / 2), 2))) AS dist
      FROM trips
      WHERE duration IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
        AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL)
