-- Sixty one-minute bins; negatives dropped, 59 minutes or more in the last bin.
WITH b AS (SELECT CAST(least(floor(duration / 60.0), 59) AS INTEGER) AS bin_min
           FROM trips WHERE duration IS NOT NULL AND duration >= 0)
SELECT CAST(r.range AS INTEGER) AS bin_min, count(b.bin_min) AS count
FROM range(60) r LEFT JOIN b ON b.bin_min = r.range
GROUP BY r.range
