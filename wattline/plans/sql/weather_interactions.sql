-- Temperature x humidity and the temperature ranges per day.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH wd AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, CAST(time + INTERVAL 1 HOUR AS DATE) AS day,
                   row_number() OVER (PARTITION BY CAST(time + INTERVAL 1 HOUR AS DATE) ORDER BY time) AS rn
            FROM (SELECT DISTINCT * FROM weather_daily)) WHERE rn = 1)
    SELECT day, temperatureMax * humidity AS temp_humidity, temperatureMax - temperatureMin AS temp_difference,
           apparentTemperatureMax - apparentTemperatureMin AS apparent_temp_diff FROM wd
)
SELECT CAST("day" AS DATE) AS "day",
       CAST("temp_humidity" AS DOUBLE) AS "temp_humidity",
       CAST("temp_difference" AS DOUBLE) AS "temp_difference",
       CAST("apparent_temp_diff" AS DOUBLE) AS "apparent_temp_diff"
FROM result
