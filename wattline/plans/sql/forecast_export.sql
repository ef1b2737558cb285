-- The boosted forecast from March 2014 in export order.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH f AS (SELECT Acorn, area, Date, Conso_kWh_predict,
                      CASE Acorn WHEN 'ACORN-P' THEN 1 WHEN 'ACORN-C' THEN 2 WHEN 'ACORN-F' THEN 3 ELSE 4 END AS seg
               FROM forecasts WHERE model = 'boosted' AND Date >= DATE '2014-03-01')
    SELECT row_number() OVER (ORDER BY seg, Acorn, area, Date) AS export_order, Acorn, area, Date, Conso_kWh_predict FROM f
)
SELECT CAST("export_order" AS BIGINT) AS "export_order",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Conso_kWh_predict" AS DOUBLE) AS "Conso_kWh_predict"
FROM result
