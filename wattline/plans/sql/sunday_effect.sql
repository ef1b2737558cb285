-- Sunday mean against the mean of all days per segment.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    g AS (SELECT Acorn, avg(CASE WHEN isodow(Date) = 7 THEN Conso_kWh END) AS sunday_mean, avg(Conso_kWh) AS all_mean
          FROM d WHERE Conso_kWh IS NOT NULL GROUP BY Acorn)
    SELECT *, sunday_mean - all_mean AS diff,
           CASE WHEN all_mean = 0 THEN NULL ELSE 100 * (sunday_mean - all_mean) / all_mean END AS pct FROM g
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("sunday_mean" AS DOUBLE) AS "sunday_mean",
       CAST("all_mean" AS DOUBLE) AS "all_mean",
       CAST("diff" AS DOUBLE) AS "diff",
       CAST("pct" AS DOUBLE) AS "pct"
FROM result
