-- Current daily readings dated on a holiday.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Acorn, Date, Conso_kWh FROM d WHERE Date IN (SELECT holiday_date FROM bank_holidays)
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("Date" AS DATE) AS "Date",
       CAST("Conso_kWh" AS DOUBLE) AS "Conso_kWh"
FROM result
