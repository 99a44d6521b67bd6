-- Sample moments of duration in minutes; skewness and kurtosis bias-corrected, 0 when constant.
SELECT count(x) AS n, avg(x) AS mean_min, median(x) AS median_min, var_samp(x) AS variance,
       stddev_samp(x) AS std_min,
       CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skewness,
       CASE WHEN count(x) < 4 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE kurtosis(x) END AS kurtosis
FROM (SELECT duration / 60.0 AS x FROM trips WHERE duration IS NOT NULL)
