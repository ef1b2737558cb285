-- Hour and level of the highest and lowest hourly mean per segment and season.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    m AS (SELECT Acorn, CASE WHEN month(DateTime) IN (12, 1, 2) THEN 'Winter' WHEN month(DateTime) IN (3, 4, 5) THEN 'Spring' WHEN month(DateTime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season, hour(DateTime) AS hour, avg(Conso_moy) AS m
          FROM h WHERE Conso_moy IS NOT NULL GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY Acorn, season ORDER BY m DESC, hour) AS rp,
                 row_number() OVER (PARTITION BY Acorn, season ORDER BY m, hour) AS rl FROM m)
    SELECT a.Acorn, a.season, a.hour AS peak_hour, a.m AS peak_kwh, b.hour AS low_hour, b.m AS low_kwh
    FROM r a JOIN r b ON a.Acorn = b.Acorn AND a.season = b.season WHERE a.rp = 1 AND b.rl = 1
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("season" AS VARCHAR) AS "season",
       CAST("peak_hour" AS INTEGER) AS "peak_hour",
       CAST("peak_kwh" AS DOUBLE) AS "peak_kwh",
       CAST("low_hour" AS INTEGER) AS "low_hour",
       CAST("low_kwh" AS DOUBLE) AS "low_kwh"
FROM result
