-- Every current daily row with the weather of its day.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1), wd AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, CAST(time + INTERVAL 1 HOUR AS DATE) AS day,
                   row_number() OVER (PARTITION BY CAST(time + INTERVAL 1 HOUR AS DATE) ORDER BY time) AS rn
            FROM (SELECT DISTINCT * FROM weather_daily)) WHERE rn = 1)
    SELECT d.area, d.Date, d.Conso_kWh, temperatureMax, temperatureMin, humidity, cloudCover, wd.day IS NOT NULL AS has_weather
    FROM d LEFT JOIN wd ON wd.day = d.Date
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("Conso_kWh" AS DOUBLE) AS "Conso_kWh",
       CAST("temperatureMax" AS DOUBLE) AS "temperatureMax",
       CAST("temperatureMin" AS DOUBLE) AS "temperatureMin",
       CAST("humidity" AS DOUBLE) AS "humidity",
       CAST("cloudCover" AS DOUBLE) AS "cloudCover",
       CAST("has_weather" AS BOOLEAN) AS "has_weather"
FROM result
