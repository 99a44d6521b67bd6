-- Exact median of per-record straight-line speed (km/s) over the records kept by
-- the per-pair Tukey filter; 0 km in 0 s is skipped, x km in 0 s is +infinity.
WITH t AS (
  SELECT duration,
         start_station_latitude AS lat1, start_station_longitude AS lon1,
         end_station_latitude AS lat2, end_station_longitude AS lon2,
         nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS origin_id,
         nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS dest_id
  FROM trips
  WHERE duration IS NOT NULL
    AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
), b AS (
  SELECT * FROM t WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND origin_id <> dest_id
), f AS (
  SELECT origin_id, dest_id, count(*) AS n,
         quantile_cont(duration, 0.25) AS q1, quantile_cont(duration, 0.75) AS q3
  FROM b GROUP BY origin_id, dest_id
), kept AS (
  SELECT b.* FROM b JOIN f USING (origin_id, dest_id)
  WHERE NOT (f.n >= 5 AND f.q3 > f.q1)
     OR (b.duration >= f.q1 - 1.5 * (f.q3 - f.q1) AND b.duration <= f.q3 + 1.5 * (f.q3 - f.q1))
), dist AS (
  SELECT duration,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2))) AS km
  FROM kept
), speeds AS (
  SELECT CASE WHEN duration <> 0 THEN km / duration
              WHEN km > 0 THEN CAST('Infinity' AS DOUBLE) END AS speed
  FROM dist
), ranked AS (
  SELECT speed, row_number() OVER (ORDER BY speed) - 1 AS r, count(*) OVER () AS n
  FROM speeds WHERE speed IS NOT NULL
)
SELECT (SELECT avg(speed) FROM ranked WHERE r IN ((n - 1) // 2, n // 2)) AS median_speed_km_per_sec
