-- Frequency, share and rank of the weather categories.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH v AS (SELECT 'weather_hourly' AS table_name, 'icon' AS column_name, icon AS value FROM weather_hourly
               UNION ALL SELECT 'weather_hourly', 'precipType', precipType FROM weather_hourly
               UNION ALL SELECT 'weather_daily', 'icon', icon FROM weather_daily
               UNION ALL SELECT 'weather_daily', 'precipType', precipType FROM weather_daily),
    c AS (SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
    SELECT *, n / sum(n) OVER (PARTITION BY table_name, column_name) AS share,
           row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) AS rank FROM c
)
SELECT CAST("table_name" AS VARCHAR) AS "table_name",
       CAST("column_name" AS VARCHAR) AS "column_name",
       CAST("value" AS VARCHAR) AS "value",
       CAST("n" AS BIGINT) AS "n",
       CAST("share" AS DOUBLE) AS "share",
       CAST("rank" AS INTEGER) AS "rank"
FROM result
