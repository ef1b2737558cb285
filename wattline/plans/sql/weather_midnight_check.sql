-- Whether every daily weather timestamp is exactly midnight.
-- Columns cast to the job's types and order.
WITH result AS (
    SELECT count(*) AS n_rows, count(CASE WHEN time <> date_trunc('day', time) THEN 1 END) AS n_not_midnight,
           count(CASE WHEN time <> date_trunc('day', time) THEN 1 END) = 0 AS all_midnight FROM weather_daily
)
SELECT CAST("n_rows" AS BIGINT) AS "n_rows",
       CAST("n_not_midnight" AS BIGINT) AS "n_not_midnight",
       CAST("all_midnight" AS BOOLEAN) AS "all_midnight"
FROM result
