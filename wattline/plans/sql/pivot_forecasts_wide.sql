-- One row per area and date with one column per model.
-- Columns cast to the job's types and order.
WITH result AS (
    SELECT area, Date, max(CASE WHEN model = 'boosted' THEN Conso_kWh_predict END) AS boosted,
           max(CASE WHEN model = 'lstm' THEN Conso_kWh_predict END) AS lstm,
           max(CASE WHEN model = 'lstm_rolling' THEN Conso_kWh_predict END) AS lstm_rolling,
           max(CASE WHEN model = 'mlp' THEN Conso_kWh_predict END) AS mlp,
           max(CASE WHEN model = 'sarimax' THEN Conso_kWh_predict END) AS sarimax,
           max(CASE WHEN model = 'svm' THEN Conso_kWh_predict END) AS svm
    FROM forecasts GROUP BY area, Date
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("boosted" AS DOUBLE) AS "boosted",
       CAST("lstm" AS DOUBLE) AS "lstm",
       CAST("lstm_rolling" AS DOUBLE) AS "lstm_rolling",
       CAST("mlp" AS DOUBLE) AS "mlp",
       CAST("sarimax" AS DOUBLE) AS "sarimax",
       CAST("svm" AS DOUBLE) AS "svm"
FROM result
