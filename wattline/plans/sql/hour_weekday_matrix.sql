-- Mean per segment by hour and weekday, with the extreme cells overall.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    c AS (SELECT Acorn, hour(DateTime) AS hour, dayname(DateTime) AS day_name, isodow(DateTime) - 1 AS day_index,
                 avg(Conso_moy) AS mean_kwh FROM h WHERE Conso_moy IS NOT NULL GROUP BY ALL)
    SELECT *, min(mean_kwh) OVER () AS all_min, max(mean_kwh) OVER () AS all_max FROM c
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("hour" AS INTEGER) AS "hour",
       CAST("day_name" AS VARCHAR) AS "day_name",
       CAST("day_index" AS INTEGER) AS "day_index",
       CAST("mean_kwh" AS DOUBLE) AS "mean_kwh",
       CAST("all_min" AS DOUBLE) AS "all_min",
       CAST("all_max" AS DOUBLE) AS "all_max"
FROM result
