-- Forward fill, and backward-then-forward fill with zero as last resort.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1)
    SELECT area, Date,
      last_value(Conso_kWh IGNORE NULLS) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill,
      coalesce(first_value(Conso_kWh IGNORE NULLS) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
               last_value(Conso_kWh IGNORE NULLS) OVER (PARTITION BY area ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               0.0) AS bfill_ffill
    FROM d
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("ffill" AS DOUBLE) AS "ffill",
       CAST("bfill_ffill" AS DOUBLE) AS "bfill_ffill"
FROM result
