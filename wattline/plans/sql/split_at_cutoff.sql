-- Test = the last 30 days before the newest date anywhere.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Date, Date > (SELECT max(Date) FROM d) - 30 AS is_test, (SELECT max(Date) FROM d) - 30 AS cutoff FROM d
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("is_test" AS BOOLEAN) AS "is_test",
       CAST("cutoff" AS DATE) AS "cutoff"
FROM result
