-- Heating and cooling degree days per day.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH wd AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, CAST(time + INTERVAL 1 HOUR AS DATE) AS day,
                   row_number() OVER (PARTITION BY CAST(time + INTERVAL 1 HOUR AS DATE) ORDER BY time) AS rn
            FROM (SELECT DISTINCT * FROM weather_daily)) WHERE rn = 1)
    SELECT day, CASE WHEN temperatureMax IS NOT NULL THEN greatest(18 - temperatureMax, 0) END AS HDD,
           CASE WHEN temperatureMax IS NOT NULL THEN greatest(temperatureMax - 21, 0) END AS CDD,
           CASE WHEN temperatureMax IS NOT NULL AND temperatureMin IS NOT NULL THEN greatest(18 - (temperatureMax + temperatureMin) / 2, 0) END AS hdd_mean,
           CASE WHEN temperatureMax IS NOT NULL AND temperatureMin IS NOT NULL THEN greatest((temperatureMax + temperatureMin) / 2 - 21, 0) END AS cdd_mean
    FROM wd
)
SELECT CAST("day" AS DATE) AS "day",
       CAST("HDD" AS DOUBLE) AS "HDD",
       CAST("CDD" AS DOUBLE) AS "CDD",
       CAST("hdd_mean" AS DOUBLE) AS "hdd_mean",
       CAST("cdd_mean" AS DOUBLE) AS "cdd_mean"
FROM result
