-- Per area, correlation of daily kWh with itself 1 to 14 calendar days earlier.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    p AS (SELECT a.area, CAST(k AS INTEGER) AS lag, a.Conso_kWh AS y, b.Conso_kWh AS x
          FROM d a CROSS JOIN range(1, 15) r(k) LEFT JOIN d b ON b.area = a.area AND b.Date = a.Date - CAST(k AS INTEGER))
    SELECT area, lag,
           CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
           regr_count(y, x) AS n
    FROM p GROUP BY area, lag
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("lag" AS INTEGER) AS "lag",
       CAST("r" AS DOUBLE) AS "r",
       CAST("n" AS BIGINT) AS "n"
FROM result
