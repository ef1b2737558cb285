-- Holiday against non-holiday mean daily kWh per segment.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1), hol AS (SELECT DISTINCT holiday_date FROM bank_holidays),
    v AS (SELECT *, Date IN (SELECT holiday_date FROM hol) AS hd FROM d WHERE Conso_kWh IS NOT NULL),
    g AS (SELECT Acorn, avg(CASE WHEN hd THEN Conso_kWh END) AS holiday_mean, avg(CASE WHEN NOT hd THEN Conso_kWh END) AS other_mean,
                 count(CASE WHEN hd THEN 1 END) AS n_holiday_days FROM v GROUP BY Acorn)
    SELECT Acorn, holiday_mean, other_mean, holiday_mean - other_mean AS diff,
           CASE WHEN other_mean = 0 THEN NULL ELSE 100 * (holiday_mean - other_mean) / other_mean END AS pct, n_holiday_days FROM g
)
SELECT CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("holiday_mean" AS DOUBLE) AS "holiday_mean",
       CAST("other_mean" AS DOUBLE) AS "other_mean",
       CAST("diff" AS DOUBLE) AS "diff",
       CAST("pct" AS DOUBLE) AS "pct",
       CAST("n_holiday_days" AS BIGINT) AS "n_holiday_days"
FROM result
