-- Values in descending order against the percent of time exceeded, per area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1)
    SELECT area, row_number() OVER (PARTITION BY area ORDER BY Conso_moy DESC) - 1 AS i, Conso_moy AS value,
           100.0 * (row_number() OVER (PARTITION BY area ORDER BY Conso_moy DESC) - 1) / count(*) OVER (PARTITION BY area) AS pct
    FROM h WHERE Conso_moy IS NOT NULL
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("i" AS BIGINT) AS "i",
       CAST("value" AS DOUBLE) AS "value",
       CAST("pct" AS DOUBLE) AS "pct"
FROM result
