-- Differences between the sarimax and boosted forecasts per area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH a AS (SELECT area, Date, Conso_kWh_predict AS a FROM forecasts WHERE model = 'boosted'),
    b AS (SELECT area, Date, Conso_kWh_predict AS b FROM forecasts WHERE model = 'sarimax'),
    j AS (SELECT * FROM a JOIN b USING (area, Date) WHERE a IS NOT NULL AND b IS NOT NULL)
    SELECT area, count(*) AS n, avg(b - a) AS mean_diff, avg(abs(b - a)) AS mean_abs_diff, max(abs(b - a)) AS max_abs_diff,
           avg(CASE WHEN a = 0 THEN NULL ELSE 100 * (b - a) / a END) AS mean_pct, stddev_samp(a) AS std_a, stddev_samp(b) AS std_b
    FROM j GROUP BY area
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("n" AS BIGINT) AS "n",
       CAST("mean_diff" AS DOUBLE) AS "mean_diff",
       CAST("mean_abs_diff" AS DOUBLE) AS "mean_abs_diff",
       CAST("max_abs_diff" AS DOUBLE) AS "max_abs_diff",
       CAST("mean_pct" AS DOUBLE) AS "mean_pct",
       CAST("std_a" AS DOUBLE) AS "std_a",
       CAST("std_b" AS DOUBLE) AS "std_b"
FROM result
