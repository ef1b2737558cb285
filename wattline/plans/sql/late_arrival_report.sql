-- Distinct rows, late rows, largest delay and corrected keys per day of reading.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH r AS (SELECT DISTINCT * FROM halfhourly_load),
    k AS (SELECT Date, area, DateTime, count(*) AS rows,
                 count(CASE WHEN date_diff('second', DateTime + INTERVAL 30 MINUTE, received_at) > 86400 THEN 1 END) AS late,
                 max(date_diff('second', DateTime + INTERVAL 30 MINUTE, received_at)) AS mx,
                 count(DISTINCT received_at) AS nv FROM r GROUP BY ALL)
    SELECT Date, sum(rows) AS n_rows, sum(late) AS n_late, max(mx) AS max_delay_s,
           count(CASE WHEN nv >= 2 THEN 1 END) AS n_corrected_keys, sum(late) / sum(rows) AS late_share
    FROM k GROUP BY Date
)
SELECT CAST("Date" AS DATE) AS "Date",
       CAST("n_rows" AS BIGINT) AS "n_rows",
       CAST("n_late" AS BIGINT) AS "n_late",
       CAST("max_delay_s" AS BIGINT) AS "max_delay_s",
       CAST("n_corrected_keys" AS BIGINT) AS "n_corrected_keys",
       CAST("late_share" AS DOUBLE) AS "late_share"
FROM result
