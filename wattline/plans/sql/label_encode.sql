-- Codes of the icon and precipitation type values in sorted order.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH v AS (SELECT DISTINCT 'icon' AS column_name, icon AS value FROM weather_daily WHERE icon IS NOT NULL
               UNION SELECT DISTINCT 'precipType', precipType FROM weather_daily WHERE precipType IS NOT NULL)
    SELECT column_name, value, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v
)
SELECT CAST("column_name" AS VARCHAR) AS "column_name",
       CAST("value" AS VARCHAR) AS "value",
       CAST("code" AS INTEGER) AS "code"
FROM result
