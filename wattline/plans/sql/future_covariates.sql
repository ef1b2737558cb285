-- Weather of each of the 32 days after each area's last date.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH wd AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, CAST(time + INTERVAL 1 HOUR AS DATE) AS day,
                   row_number() OVER (PARTITION BY CAST(time + INTERVAL 1 HOUR AS DATE) ORDER BY time) AS rn
            FROM (SELECT DISTINCT * FROM weather_daily)) WHERE rn = 1),
    l AS (SELECT area, max(Date) AS last FROM daily_load GROUP BY area),
    s AS (SELECT area, CAST(last + CAST(i AS INTEGER) AS DATE) AS Date FROM l, range(1, 33) r(i))
    SELECT s.area, s.Date, temperatureMax, temperatureMin, humidity, windSpeed, cloudCover FROM s LEFT JOIN wd ON wd.day = s.Date
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("temperatureMax" AS DOUBLE) AS "temperatureMax",
       CAST("temperatureMin" AS DOUBLE) AS "temperatureMin",
       CAST("humidity" AS DOUBLE) AS "humidity",
       CAST("windSpeed" AS DOUBLE) AS "windSpeed",
       CAST("cloudCover" AS DOUBLE) AS "cloudCover"
FROM result
