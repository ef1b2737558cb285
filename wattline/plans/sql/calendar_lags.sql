-- Daily kWh exactly one and seven calendar days earlier.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT a.area, a.Date, p1.Conso_kWh AS prev_day, p7.Conso_kWh AS prev_week
    FROM d a LEFT JOIN d p1 ON p1.area = a.area AND p1.Date = a.Date - 1
    LEFT JOIN d p7 ON p7.area = a.area AND p7.Date = a.Date - 7
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("prev_day" AS DOUBLE) AS "prev_day",
       CAST("prev_week" AS DOUBLE) AS "prev_week"
FROM result
