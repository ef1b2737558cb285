-- Span, rows, distinct, missing, duplicated and null dates per area.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (
        SELECT * EXCLUDE (rn, Conso_kWh), CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS Conso_kWh
        FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn
              FROM daily_load) WHERE rn = 1),
    pd AS (SELECT area, Date, count(*) AS rows FROM daily_load GROUP BY area, Date),
    g AS (SELECT pd.area, min(pd.Date) AS first_date, max(pd.Date) AS last_date, sum(rows) AS n_rows,
                 count(*) AS n_dates, count(CASE WHEN rows > 1 THEN 1 END) AS duplicate_dates,
                 count(CASE WHEN d.Conso_kWh IS NULL THEN 1 END) AS null_dates
          FROM pd JOIN d ON pd.area = d.area AND pd.Date = d.Date GROUP BY pd.area)
    SELECT area, first_date, last_date, n_rows, n_dates, date_diff('day', first_date, last_date) + 1 AS expected_days,
           date_diff('day', first_date, last_date) + 1 - n_dates AS missing_days, duplicate_dates, null_dates,
           2.0 / (date_diff('day', first_date, last_date) + 1) AS holdout_share FROM g
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("first_date" AS DATE) AS "first_date",
       CAST("last_date" AS DATE) AS "last_date",
       CAST("n_rows" AS BIGINT) AS "n_rows",
       CAST("n_dates" AS BIGINT) AS "n_dates",
       CAST("expected_days" AS BIGINT) AS "expected_days",
       CAST("missing_days" AS BIGINT) AS "missing_days",
       CAST("duplicate_dates" AS BIGINT) AS "duplicate_dates",
       CAST("null_dates" AS BIGINT) AS "null_dates",
       CAST("holdout_share" AS DOUBLE) AS "holdout_share"
FROM result
