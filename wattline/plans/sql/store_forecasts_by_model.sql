-- The stored rows of the sarimax model.
-- Columns cast to the job's types and order.
WITH result AS (
    SELECT model, Acorn, area, Date, Conso_kWh_predict FROM forecasts WHERE model = 'sarimax'
)
SELECT CAST("model" AS VARCHAR) AS "model",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Conso_kWh_predict" AS DOUBLE) AS "Conso_kWh_predict"
FROM result
