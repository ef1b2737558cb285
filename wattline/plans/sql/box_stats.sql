-- Quartiles, whiskers and values beyond the fences per segment and hour.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    v AS (SELECT Acorn, hour(DateTime) AS hour, Conso_moy AS v FROM h WHERE Conso_moy IS NOT NULL),
    q AS (SELECT Acorn, hour, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL),
    f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
    SELECT f.Acorn, f.hour, q1, median, q3, min(CASE WHEN v >= lo THEN v END) AS whisker_low,
           max(CASE WHEN v <= hi THEN v END) AS whisker_high, count(CASE WHEN v < lo OR v > hi THEN 1 END) AS n_outside
    FROM f JOIN v ON f.Acorn = v.Acorn AND f.hour = v.hour GROUP BY f.Acorn, f.hour, q1, median, q3
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("hour" AS INTEGER) AS "hour",
       CAST("q1" AS DOUBLE) AS "q1",
       CAST("median" AS DOUBLE) AS "median",
       CAST("q3" AS DOUBLE) AS "q3",
       CAST("whisker_low" AS DOUBLE) AS "whisker_low",
       CAST("whisker_high" AS DOUBLE) AS "whisker_high",
       CAST("n_outside" AS BIGINT) AS "n_outside"
FROM result
