-- Weekend against weekday mean daily kWh per segment.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    g AS (SELECT Acorn, avg(CASE WHEN isodow(Date) <= 5 THEN Conso_kWh END) AS weekday_mean,
                 avg(CASE WHEN isodow(Date) > 5 THEN Conso_kWh END) AS weekend_mean
          FROM d WHERE Conso_kWh IS NOT NULL GROUP BY Acorn)
    SELECT *, weekend_mean - weekday_mean AS diff,
           CASE WHEN weekday_mean = 0 THEN NULL ELSE 100 * (weekend_mean - weekday_mean) / weekday_mean END AS pct FROM g
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("weekday_mean" AS DOUBLE) AS "weekday_mean",
       CAST("weekend_mean" AS DOUBLE) AS "weekend_mean",
       CAST("diff" AS DOUBLE) AS "diff",
       CAST("pct" AS DOUBLE) AS "pct"
FROM result
