-- Gaussian kernel density of daily kWh per segment on a 100-point grid.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    v AS (SELECT Acorn, Conso_kWh AS v FROM d WHERE Conso_kWh IS NOT NULL),
    s AS (SELECT Acorn, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v GROUP BY Acorn HAVING count(*) >= 2 AND stddev_samp(v) > 0),
    g AS (SELECT Acorn, n, sd * pow(n, -0.2) AS h, CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 99 AS x FROM s, range(0, 100) r(j))
    SELECT g.Acorn, g.j, g.x, sum(exp(-((g.x - v.v) / g.h) * ((g.x - v.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
    FROM g JOIN v ON g.Acorn = v.Acorn GROUP BY g.Acorn, g.j, g.x, g.n, g.h
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("j" AS INTEGER) AS "j",
       CAST("x" AS DOUBLE) AS "x",
       CAST("density" AS DOUBLE) AS "density"
FROM result
