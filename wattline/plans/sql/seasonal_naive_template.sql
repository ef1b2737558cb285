-- The template filled with the reading at the same time a week earlier.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1)
    SELECT t.Acorn, t.area, t.DateTime, h.Conso_moy AS Conso_moy_predict
    FROM halfhourly_template t LEFT JOIN h ON h.area = t.area AND h.DateTime = t.DateTime - INTERVAL 7 DAY
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("area" AS VARCHAR) AS "area",
       CAST("DateTime" AS TIMESTAMP) AS "DateTime",
       CAST("Conso_moy_predict" AS DOUBLE) AS "Conso_moy_predict"
FROM result
