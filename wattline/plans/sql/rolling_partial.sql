-- Seven-row trailing mean and std over whatever values exist.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Date, avg(Conso_kWh) OVER w AS roll7_mean,
           CASE WHEN count(Conso_kWh) OVER w >= 2 THEN stddev_samp(Conso_kWh) OVER w END AS roll7_std
    FROM d WINDOW w AS (PARTITION BY area ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("roll7_mean" AS DOUBLE) AS "roll7_mean",
       CAST("roll7_std" AS DOUBLE) AS "roll7_std"
FROM result
