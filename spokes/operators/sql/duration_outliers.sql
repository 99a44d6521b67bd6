-- Global Tukey fences on duration in minutes with outlier count and whiskers.
WITH m AS (SELECT duration / 60.0 AS x FROM trips WHERE duration IS NOT NULL),
f AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM m),
g AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f)
SELECT count(x) AS n, q1, q3, iqr, lower, upper,
       count(*) FILTER (WHERE x < lower OR x > upper) AS n_outliers,
       100.0 * count(*) FILTER (WHERE x < lower OR x > upper) / count(x) AS pct_outliers,
       min(x) FILTER (WHERE x >= lower) AS whisker_low, max(x) FILTER (WHERE x <= upper) AS whisker_high
FROM m, g GROUP BY q1, q3, iqr, lower, upper
