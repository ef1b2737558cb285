-- Daily kWh per household of each area from current half-hourly readings.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1)
    SELECT area, Date, min(Acorn) AS Acorn, sum(Conso_moy) AS daily_kwh, count(Conso_moy) AS n_slots
    FROM h GROUP BY area, Date
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("daily_kwh" AS DOUBLE) AS "daily_kwh",
       CAST("n_slots" AS BIGINT) AS "n_slots"
FROM result
