-- Mean and std of the previous 3 and 7 values, current day excluded.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Date,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS prior_mean_3,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS prior_std_3,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS prior_mean_7,
      CASE WHEN count(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN stddev_samp(Conso_kWh) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS prior_std_7
    FROM d
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("prior_mean_3" AS DOUBLE) AS "prior_mean_3",
       CAST("prior_std_3" AS DOUBLE) AS "prior_std_3",
       CAST("prior_mean_7" AS DOUBLE) AS "prior_mean_7",
       CAST("prior_std_7" AS DOUBLE) AS "prior_std_7"
FROM result
