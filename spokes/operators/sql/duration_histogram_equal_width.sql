-- Fifty equal-width bins over durations up to 60 minutes; the last bin is closed.
WITH m AS (SELECT duration / 60.0 AS x FROM trips WHERE duration IS NOT NULL AND duration / 60.0 <= 60),
r0 AS (SELECT min(x) AS a, max(x) AS b FROM m HAVING count(x) > 0),
r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo0, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi0 FROM r0),
bins AS (SELECT CAST(g.range AS INTEGER) AS bin, lo0 + g.range * ((hi0 - lo0) / 50) AS lo,
                lo0 + (g.range + 1) * ((hi0 - lo0) / 50) AS hi, hi0 FROM r, range(50) g)
SELECT bin, lo, hi,
       (SELECT count(*) FROM m WHERE m.x >= bins.lo AND (m.x < bins.hi OR (bins.bin = 49 AND m.x <= bins.hi0))) AS count
FROM bins
