-- Count, mean, std, min, quartiles and max of daily kWh per segment.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT Acorn, count(Conso_kWh) AS n, avg(Conso_kWh) AS mean, stddev_samp(Conso_kWh) AS std, min(Conso_kWh) AS min,
           quantile_cont(Conso_kWh, 0.25) AS q25, quantile_cont(Conso_kWh, 0.5) AS median,
           quantile_cont(Conso_kWh, 0.75) AS q75, max(Conso_kWh) AS max
    FROM d WHERE Conso_kWh IS NOT NULL GROUP BY Acorn
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("n" AS BIGINT) AS "n",
       CAST("mean" AS DOUBLE) AS "mean",
       CAST("std" AS DOUBLE) AS "std",
       CAST("min" AS DOUBLE) AS "min",
       CAST("q25" AS DOUBLE) AS "q25",
       CAST("median" AS DOUBLE) AS "median",
       CAST("q75" AS DOUBLE) AS "q75",
       CAST("max" AS DOUBLE) AS "max"
FROM result
