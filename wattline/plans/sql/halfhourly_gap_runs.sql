-- Every run of missing half-hours inside each area's history.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH p AS (SELECT DISTINCT area, DateTime FROM halfhourly_load),
    n AS (SELECT area, DateTime, lead(DateTime) OVER (PARTITION BY area ORDER BY DateTime) AS nx FROM p)
    SELECT area, DateTime + INTERVAL 30 MINUTE AS gap_start, nx - INTERVAL 30 MINUTE AS gap_end,
           CAST(date_diff('minute', DateTime, nx) / 30 - 1 AS BIGINT) AS n_slots
    FROM n WHERE date_diff('minute', DateTime, nx) > 30
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("gap_start" AS TIMESTAMP) AS "gap_start",
       CAST("gap_end" AS TIMESTAMP) AS "gap_end",
       CAST("n_slots" AS BIGINT) AS "n_slots"
FROM result
