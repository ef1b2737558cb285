-- Daily kWh lagged by 1, 2, 3, 7, 14, 21 and 28 rows of the same area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Date, Conso_kWh,
      lag(Conso_kWh, 1) OVER w AS lag_1, lag(Conso_kWh, 2) OVER w AS lag_2, lag(Conso_kWh, 3) OVER w AS lag_3,
      lag(Conso_kWh, 7) OVER w AS lag_7, lag(Conso_kWh, 14) OVER w AS lag_14, lag(Conso_kWh, 21) OVER w AS lag_21,
      lag(Conso_kWh, 28) OVER w AS lag_28
    FROM d WINDOW w AS (PARTITION BY area ORDER BY Date)
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Conso_kWh" AS DOUBLE) AS "Conso_kWh",
       CAST("lag_1" AS DOUBLE) AS "lag_1",
       CAST("lag_2" AS DOUBLE) AS "lag_2",
       CAST("lag_3" AS DOUBLE) AS "lag_3",
       CAST("lag_7" AS DOUBLE) AS "lag_7",
       CAST("lag_14" AS DOUBLE) AS "lag_14",
       CAST("lag_21" AS DOUBLE) AS "lag_21",
       CAST("lag_28" AS DOUBLE) AS "lag_28"
FROM result
