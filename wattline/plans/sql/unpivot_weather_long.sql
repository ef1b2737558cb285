-- Daily weather in long form without missing values.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH w AS (SELECT DISTINCT * FROM weather_daily),
    l AS (UNPIVOT (SELECT time, CAST(time + INTERVAL 1 HOUR AS DATE) AS day, temperatureMax, temperatureMin, temperatureHigh, temperatureLow, apparentTemperatureMax, apparentTemperatureMin, apparentTemperatureHigh, apparentTemperatureLow, windBearing, windSpeed, dewPoint, cloudCover, pressure, visibility, humidity, uvIndex, moonPhase FROM w)
          ON temperatureMax, temperatureMin, temperatureHigh, temperatureLow, apparentTemperatureMax, apparentTemperatureMin, apparentTemperatureHigh, apparentTemperatureLow, windBearing, windSpeed, dewPoint, cloudCover, pressure, visibility, humidity, uvIndex, moonPhase INTO NAME variable VALUE value)
    SELECT time, day, variable, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT CAST("time" AS TIMESTAMP) AS "time",
       CAST("day" AS DATE) AS "day",
       CAST("variable" AS VARCHAR) AS "variable",
       CAST("value" AS DOUBLE) AS "value"
FROM result
