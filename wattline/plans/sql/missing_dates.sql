-- Dates absent from each area's daily history between its first and last day.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH b AS (SELECT area, min(Date) AS a, max(Date) AS z FROM daily_load GROUP BY area),
    s AS (SELECT area, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM b)
    SELECT s.area, s.missing_date FROM s ANTI JOIN (SELECT DISTINCT area, Date FROM daily_load) p
    ON s.area = p.area AND s.missing_date = p.Date
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("missing_date" AS DATE) AS "missing_date"
FROM result
