-- The first and last five rows of each area's daily history.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    r AS (SELECT area, Date, Conso_kWh, row_number() OVER (PARTITION BY area ORDER BY Date) AS a,
                 row_number() OVER (PARTITION BY area ORDER BY Date DESC) AS z FROM d)
    SELECT area, 'head' AS "end", a AS pos, Date, Conso_kWh FROM r WHERE a <= 5
    UNION ALL SELECT area, 'tail', z, Date, Conso_kWh FROM r WHERE z <= 5
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("end" AS VARCHAR) AS "end",
       CAST("pos" AS INTEGER) AS "pos",
       CAST("Date" AS DATE) AS "Date",
       CAST("Conso_kWh" AS DOUBLE) AS "Conso_kWh"
FROM result
