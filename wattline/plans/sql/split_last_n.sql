-- The last 96 half-hours of each area form the test set.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    p AS (SELECT area, DateTime, row_number() OVER (PARTITION BY area ORDER BY DateTime) - 1 AS position,
                 count(*) OVER (PARTITION BY area) AS length FROM h)
    SELECT *, position >= length - 96 AS is_test FROM p
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("DateTime" AS TIMESTAMP) AS "DateTime",
       CAST("position" AS BIGINT) AS "position",
       CAST("length" AS BIGINT) AS "length",
       CAST("is_test" AS BOOLEAN) AS "is_test"
FROM result
