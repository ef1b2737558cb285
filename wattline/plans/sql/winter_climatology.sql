-- December-February statistics of the weather and of each area's client count.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH wd AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, CAST(time + INTERVAL 1 HOUR AS DATE) AS day,
                   row_number() OVER (PARTITION BY CAST(time + INTERVAL 1 HOUR AS DATE) ORDER BY time) AS rn
            FROM (SELECT DISTINCT * FROM weather_daily)) WHERE rn = 1), d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    w AS (SELECT * FROM wd WHERE month(day) IN (12, 1, 2)),
    l AS (UNPIVOT (SELECT temperatureMax, temperatureMin, temperatureHigh, temperatureLow, apparentTemperatureMax, apparentTemperatureMin, apparentTemperatureHigh, apparentTemperatureLow, windBearing, windSpeed, dewPoint, cloudCover, pressure, visibility, humidity, uvIndex, moonPhase FROM w) ON temperatureMax, temperatureMin, temperatureHigh, temperatureLow, apparentTemperatureMax, apparentTemperatureMin, apparentTemperatureHigh, apparentTemperatureLow, windBearing, windSpeed, dewPoint, cloudCover, pressure, visibility, humidity, uvIndex, moonPhase INTO NAME variable VALUE v)
    SELECT NULL::VARCHAR AS area, variable, avg(v) AS mean, stddev_samp(v) AS std, count(v) AS n FROM l WHERE NOT isnan(v) GROUP BY variable
    UNION ALL
    SELECT area, 'nb_clients', avg(nb_clients), stddev_samp(nb_clients), count(nb_clients) FROM d WHERE month(Date) IN (12, 1, 2) GROUP BY area
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("variable" AS VARCHAR) AS "variable",
       CAST("mean" AS DOUBLE) AS "mean",
       CAST("std" AS DOUBLE) AS "std",
       CAST("n" AS BIGINT) AS "n"
FROM result
