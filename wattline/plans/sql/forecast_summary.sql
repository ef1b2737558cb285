-- Span, level, spread and first-to-last-week change of each stored series.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH f AS (SELECT *, row_number() OVER (PARTITION BY model, area ORDER BY Date) AS a,
                      row_number() OVER (PARTITION BY model, area ORDER BY Date DESC) AS z
               FROM forecasts WHERE Conso_kWh_predict IS NOT NULL),
    g AS (SELECT model, area, min(Date) AS first_date, max(Date) AS last_date, count(*) AS n, avg(Conso_kWh_predict) AS mean,
                 min(Conso_kWh_predict) AS min, max(Conso_kWh_predict) AS max, stddev_samp(Conso_kWh_predict) AS std,
                 avg(CASE WHEN a <= 7 THEN Conso_kWh_predict END) AS first7, avg(CASE WHEN z <= 7 THEN Conso_kWh_predict END) AS last7
          FROM f GROUP BY model, area)
    SELECT model, area, first_date, last_date, n, mean, min, max, std, CASE WHEN mean = 0 THEN NULL ELSE 100 * std / mean END AS cv_pct,
           first7, last7, CASE WHEN first7 = 0 THEN NULL ELSE 100 * (last7 - first7) / first7 END AS change_pct FROM g
)
SELECT CAST("model" AS VARCHAR) AS "model",
       CAST("area" AS VARCHAR) AS "area",
       CAST("first_date" AS DATE) AS "first_date",
       CAST("last_date" AS DATE) AS "last_date",
       CAST("n" AS BIGINT) AS "n",
       CAST("mean" AS DOUBLE) AS "mean",
       CAST("min" AS DOUBLE) AS "min",
       CAST("max" AS DOUBLE) AS "max",
       CAST("std" AS DOUBLE) AS "std",
       CAST("cv_pct" AS DOUBLE) AS "cv_pct",
       CAST("first7" AS DOUBLE) AS "first7",
       CAST("last7" AS DOUBLE) AS "last7",
       CAST("change_pct" AS DOUBLE) AS "change_pct"
FROM result
