-- Days with more than seven missing temperature readings.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH t AS (SELECT CASE WHEN regexp_matches(trim(DateTime), '^\d{4}-\d{2}-\d{2}$') OR regexp_matches(trim(DateTime), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                           THEN TRY_CAST(trim(DateTime) AS TIMESTAMP) END AS ts,
                      TRY_CAST(replace(trim(Temperature), ',', '.') AS DOUBLE) AS temp FROM temperatures)
    SELECT CAST(ts AS DATE) AS day, count(CASE WHEN temp IS NULL THEN 1 END) AS n_missing FROM t WHERE ts IS NOT NULL
    GROUP BY ALL HAVING count(CASE WHEN temp IS NULL THEN 1 END) > 7
)
SELECT CAST("day" AS DATE) AS "day",
       CAST("n_missing" AS BIGINT) AS "n_missing"
FROM result
