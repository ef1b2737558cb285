-- Three expanding-window folds per area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    p AS (SELECT area, DateTime, row_number() OVER (PARTITION BY area ORDER BY DateTime) - 1 AS p,
                 count(*) OVER (PARTITION BY area) AS n FROM h),
    m AS (SELECT *, n // 4 AS m FROM p),
    f AS (SELECT *, unnest([0, 1, 2]) AS fold FROM m WHERE m > 0)
    SELECT area, fold, DateTime, CASE WHEN p < n - (3 - fold) * m THEN 'train' ELSE 'test' END AS role
    FROM f WHERE p < n - (3 - fold) * m + m
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("fold" AS INTEGER) AS "fold",
       CAST("DateTime" AS TIMESTAMP) AS "DateTime",
       CAST("role" AS VARCHAR) AS "role"
FROM result
