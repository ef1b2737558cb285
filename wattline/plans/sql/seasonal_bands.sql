-- Mean and one-std band per segment, season and hour.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1)
    SELECT Acorn, CASE WHEN month(DateTime) IN (12, 1, 2) THEN 'Winter' WHEN month(DateTime) IN (3, 4, 5) THEN 'Spring' WHEN month(DateTime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season, hour(DateTime) AS hour, avg(Conso_moy) AS mean_kwh,
           stddev_samp(Conso_moy) AS std_kwh, avg(Conso_moy) - stddev_samp(Conso_moy) AS lower,
           avg(Conso_moy) + stddev_samp(Conso_moy) AS upper, count(Conso_moy) AS n
    FROM h WHERE Conso_moy IS NOT NULL GROUP BY ALL
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("season" AS VARCHAR) AS "season",
       CAST("hour" AS INTEGER) AS "hour",
       CAST("mean_kwh" AS DOUBLE) AS "mean_kwh",
       CAST("std_kwh" AS DOUBLE) AS "std_kwh",
       CAST("lower" AS DOUBLE) AS "lower",
       CAST("upper" AS DOUBLE) AS "upper",
       CAST("n" AS BIGINT) AS "n"
FROM result
