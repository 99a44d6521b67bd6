-- Records kept by the per-pair Tukey filter: pairs with at least 5 records and a
-- positive IQR keep durations inside the 1.5 IQR fences; other pairs keep all.
WITH t AS (
  SELECT file_path, rec_index, duration,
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
)
SELECT b.file_path, b.rec_index, b.origin_id, b.dest_id, b.duration
FROM b JOIN f USING (origin_id, dest_id)
WHERE NOT (f.n >= 5 AND f.q3 > f.q1)
   OR (b.duration >= f.q1 - 1.5 * (f.q3 - f.q1) AND b.duration <= f.q3 + 1.5 * (f.q3 - f.q1))
