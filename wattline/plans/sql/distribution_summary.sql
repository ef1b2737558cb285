-- Moments, quartiles, IQR, CV and range per segment and season.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1)
    SELECT Acorn, CASE WHEN month(DateTime) IN (12, 1, 2) THEN 'Winter' WHEN month(DateTime) IN (3, 4, 5) THEN 'Spring' WHEN month(DateTime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season, count(Conso_moy) AS n, avg(Conso_moy) AS mean,
           quantile_cont(Conso_moy, 0.5) AS median, stddev_samp(Conso_moy) AS std, min(Conso_moy) AS min,
           max(Conso_moy) AS max, quantile_cont(Conso_moy, 0.25) AS q25, quantile_cont(Conso_moy, 0.75) AS q75,
           quantile_cont(Conso_moy, 0.75) - quantile_cont(Conso_moy, 0.25) AS iqr,
           CASE WHEN avg(Conso_moy) = 0 THEN NULL ELSE stddev_samp(Conso_moy) / avg(Conso_moy) END AS cv,
           max(Conso_moy) - min(Conso_moy) AS value_range
    FROM h WHERE Conso_moy IS NOT NULL GROUP BY ALL
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("season" AS VARCHAR) AS "season",
       CAST("n" AS BIGINT) AS "n",
       CAST("mean" AS DOUBLE) AS "mean",
       CAST("median" AS DOUBLE) AS "median",
       CAST("std" AS DOUBLE) AS "std",
       CAST("min" AS DOUBLE) AS "min",
       CAST("max" AS DOUBLE) AS "max",
       CAST("q25" AS DOUBLE) AS "q25",
       CAST("q75" AS DOUBLE) AS "q75",
       CAST("iqr" AS DOUBLE) AS "iqr",
       CAST("cv" AS DOUBLE) AS "cv",
       CAST("value_range" AS DOUBLE) AS "value_range"
FROM result
