-- Household energy per segment and day over the latest half-hourly versions.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1)
    SELECT Acorn, Date, sum(Conso_moy * nb_clients) AS total_kwh, count(Conso_moy) AS n_readings,
           count(DISTINCT area) AS n_areas
    FROM h GROUP BY Acorn, Date
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("Date" AS DATE) AS "Date",
       CAST("total_kwh" AS DOUBLE) AS "total_kwh",
       CAST("n_readings" AS BIGINT) AS "n_readings",
       CAST("n_areas" AS BIGINT) AS "n_areas"
FROM result
