-- Hourly means on a complete grid per area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH h AS (
        SELECT * EXCLUDE (rn, Conso_moy), CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END AS Conso_moy
        FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn
              FROM halfhourly_load) WHERE rn = 1),
    b AS (SELECT area, date_trunc('hour', DateTime) AS hour_start, avg(Conso_moy) AS mean_kwh, count(Conso_moy) AS n
          FROM h GROUP BY ALL),
    s AS (SELECT area, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM b GROUP BY area)
    SELECT s.area, s.hour_start, b.mean_kwh, coalesce(b.n, 0) AS n FROM s LEFT JOIN b USING (area, hour_start)
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("hour_start" AS TIMESTAMP) AS "hour_start",
       CAST("mean_kwh" AS DOUBLE) AS "mean_kwh",
       CAST("n" AS BIGINT) AS "n"
FROM result
