-- Hourly weather rows with at least one missing value.
-- Columns cast to the job's types and order.
WITH result AS (
    SELECT * FROM weather_hourly WHERE visibility IS NULL OR isnan(visibility) OR windBearing IS NULL OR isnan(windBearing)
      OR temperature IS NULL OR isnan(temperature) OR time IS NULL OR dewPoint IS NULL OR isnan(dewPoint) OR pressure IS NULL
      OR isnan(pressure) OR apparentTemperature IS NULL OR isnan(apparentTemperature) OR windSpeed IS NULL OR isnan(windSpeed)
      OR precipType IS NULL OR icon IS NULL OR humidity IS NULL OR isnan(humidity) OR summary IS NULL
)
SELECT CAST("visibility" AS DOUBLE) AS "visibility",
       CAST("windBearing" AS DOUBLE) AS "windBearing",
       CAST("temperature" AS DOUBLE) AS "temperature",
       CAST("time" AS TIMESTAMP) AS "time",
       CAST("dewPoint" AS DOUBLE) AS "dewPoint",
       CAST("pressure" AS DOUBLE) AS "pressure",
       CAST("apparentTemperature" AS DOUBLE) AS "apparentTemperature",
       CAST("windSpeed" AS DOUBLE) AS "windSpeed",
       CAST("precipType" AS VARCHAR) AS "precipType",
       CAST("icon" AS VARCHAR) AS "icon",
       CAST("humidity" AS DOUBLE) AS "humidity",
       CAST("summary" AS VARCHAR) AS "summary"
FROM result
