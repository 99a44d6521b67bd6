-- Trips between two different known stations, with trimmed ids.
SELECT file_path, rec_index, o AS origin_id, d AS dest_id
FROM (SELECT file_path, rec_index,
             nullif(regexp_replace(start_station_id, '^\s+|\s+$', '', 'g'), '') AS o,
             nullif(regexp_replace(end_station_id, '^\s+|\s+$', '', 'g'), '') AS d
      FROM trips)
WHERE o IS NOT NULL AND d IS NOT NULL AND o <> d
