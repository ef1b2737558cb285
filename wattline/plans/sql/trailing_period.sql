-- Each area's readings from its last seven days.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    l AS (SELECT area, max(DateTime) AS last FROM h GROUP BY area)
    SELECT h.area, h.DateTime, h.Conso_moy FROM h JOIN l ON h.area = l.area WHERE h.DateTime >= l.last - INTERVAL 7 DAY
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("DateTime" AS TIMESTAMP) AS "DateTime",
       CAST("Conso_moy" AS DOUBLE) AS "Conso_moy"
FROM result
