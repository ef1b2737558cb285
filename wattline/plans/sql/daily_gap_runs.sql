-- The three longest runs of consecutive missing days per area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH p AS (SELECT DISTINCT area, Date FROM daily_load),
    n AS (SELECT area, Date, lead(Date) OVER (PARTITION BY area ORDER BY Date) AS nx FROM p),
    g AS (SELECT area, Date + 1 AS gap_start, nx - 1 AS gap_end, date_diff('day', Date, nx) - 1 AS gap_days
          FROM n WHERE date_diff('day', Date, nx) > 1),
    r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY gap_days DESC, gap_start) AS gap_rank FROM g)
    SELECT area, gap_rank, gap_start, gap_end, gap_days FROM r WHERE gap_rank <= 3
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("gap_rank" AS INTEGER) AS "gap_rank",
       CAST("gap_start" AS DATE) AS "gap_start",
       CAST("gap_end" AS DATE) AS "gap_end",
       CAST("gap_days" AS BIGINT) AS "gap_days"
FROM result
