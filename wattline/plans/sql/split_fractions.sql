-- Chronological 70/10/20 split of each area's daily history.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    p AS (SELECT area, Date, row_number() OVER (PARTITION BY area ORDER BY Date) - 1 AS position,
                 count(*) OVER (PARTITION BY area) AS n FROM d)
    SELECT area, Date, position,
      CASE WHEN position < floor(n * (1.0::DOUBLE - 0.2::DOUBLE - 0.1::DOUBLE)) THEN 'train'
           WHEN position < floor(n * (1.0::DOUBLE - 0.2::DOUBLE)) THEN 'val' ELSE 'test' END AS split FROM p
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Date" AS DATE) AS "Date",
       CAST("position" AS BIGINT) AS "position",
       CAST("split" AS VARCHAR) AS "split"
FROM result
