-- Daily actuals beside the boosted forecast, with a blended value.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    f AS (SELECT * FROM forecasts WHERE model = 'boosted'),
    avf AS (SELECT coalesce(d.area, f.area) AS area, coalesce(d.Date, f.Date) AS Date, coalesce(d.Acorn, f.Acorn) AS Acorn,
                   d.Conso_kWh AS actual, f.Conso_kWh_predict AS predicted, coalesce(d.Conso_kWh, f.Conso_kWh_predict) AS blended,
                   CASE WHEN d.Conso_kWh IS NOT NULL THEN 'actual' WHEN f.Conso_kWh_predict IS NOT NULL THEN 'forecast' ELSE 'none' END AS source
            FROM d FULL OUTER JOIN f ON d.area = f.area AND d.Date = f.Date)
    SELECT * FROM avf
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("actual" AS DOUBLE) AS "actual",
       CAST("predicted" AS DOUBLE) AS "predicted",
       CAST("blended" AS DOUBLE) AS "blended",
       CAST("source" AS VARCHAR) AS "source"
FROM result
