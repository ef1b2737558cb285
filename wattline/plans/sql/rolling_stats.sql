-- Trailing mean, std, min and max over 3 to 30 rows, current row included.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Date,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS mean_3,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS std_3,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN min(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS min_3,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS max_3,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS mean_7,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS std_7,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN min(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS min_7,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN max(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS max_7,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS mean_14,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS std_14,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN min(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS min_14,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS max_14,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS mean_21,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS std_21,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN min(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS min_21,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21 THEN max(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS max_21,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS mean_30,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS std_30,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN min(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS min_30,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN max(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS max_30
    FROM d
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("mean_3" AS DOUBLE) AS "mean_3",
       CAST("std_3" AS DOUBLE) AS "std_3",
       CAST("min_3" AS DOUBLE) AS "min_3",
       CAST("max_3" AS DOUBLE) AS "max_3",
       CAST("mean_7" AS DOUBLE) AS "mean_7",
       CAST("std_7" AS DOUBLE) AS "std_7",
       CAST("min_7" AS DOUBLE) AS "min_7",
       CAST("max_7" AS DOUBLE) AS "max_7",
       CAST("mean_14" AS DOUBLE) AS "mean_14",
       CAST("std_14" AS DOUBLE) AS "std_14",
       CAST("min_14" AS DOUBLE) AS "min_14",
       CAST("max_14" AS DOUBLE) AS "max_14",
       CAST("mean_21" AS DOUBLE) AS "mean_21",
       CAST("std_21" AS DOUBLE) AS "std_21",
       CAST("min_21" AS DOUBLE) AS "min_21",
       CAST("max_21" AS DOUBLE) AS "max_21",
       CAST("mean_30" AS DOUBLE) AS "mean_30",
       CAST("std_30" AS DOUBLE) AS "std_30",
       CAST("min_30" AS DOUBLE) AS "min_30",
       CAST("max_30" AS DOUBLE) AS "max_30"
FROM result
