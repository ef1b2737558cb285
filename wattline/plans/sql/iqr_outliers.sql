-- Area-days outside their segment's 1.5 IQR fences, with a holiday flag.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1), hol AS (SELECT DISTINCT holiday_date FROM bank_holidays),
    v AS (SELECT * FROM d WHERE Conso_kWh IS NOT NULL),
    q AS (SELECT Acorn, quantile_cont(Conso_kWh, 0.25) AS q1, quantile_cont(Conso_kWh, 0.75) AS q3 FROM v GROUP BY Acorn)
    SELECT v.area, v.Date, v.Acorn, v.Conso_kWh, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           v.Date IN (SELECT holiday_date FROM hol) AS is_holiday
    FROM v JOIN q ON v.Acorn = q.Acorn
    WHERE v.Conso_kWh < q1 - 1.5 * (q3 - q1) OR v.Conso_kWh > q3 + 1.5 * (q3 - q1)
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("Conso_kWh" AS DOUBLE) AS "Conso_kWh",
       CAST("lower_fence" AS DOUBLE) AS "lower_fence",
       CAST("upper_fence" AS DOUBLE) AS "upper_fence",
       CAST("is_holiday" AS BOOLEAN) AS "is_holiday"
FROM result
