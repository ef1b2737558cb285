-- Headline figures over forecast rows only, with the first forecast date.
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
            FROM d FULL OUTER JOIN f ON d.area = f.area AND d.Date = f.Date),
    p AS (SELECT * FROM avf WHERE Date BETWEEN DATE '2014-02-01' AND DATE '2014-03-31' AND predicted IS NOT NULL),
    pk AS (SELECT area, Date FROM p ORDER BY predicted DESC, area, Date LIMIT 1)
    SELECT sum(predicted) AS total, sum(predicted) / count(*) AS mean_per_row, count(*) AS n_rows, max(predicted) AS peak_value,
           (SELECT area FROM pk) AS peak_area, (SELECT Date FROM pk) AS peak_date, min(Date) AS first_date FROM p
)
SELECT CAST("total" AS DOUBLE) AS "total",
       CAST("mean_per_row" AS DOUBLE) AS "mean_per_row",
       CAST("n_rows" AS BIGINT) AS "n_rows",
       CAST("peak_value" AS DOUBLE) AS "peak_value",
       CAST("peak_area" AS VARCHAR) AS "peak_area",
       CAST("peak_date" AS DATE) AS "peak_date",
       CAST("first_date" AS DATE) AS "first_date"
FROM result
