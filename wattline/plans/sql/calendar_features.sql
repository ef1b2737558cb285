-- Calendar parts, names, flags, seasons and cyclical encodings per date.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH d AS (SELECT DISTINCT Date FROM daily_load)
    SELECT Date, isodow(Date) - 1 AS weekday, day(Date) AS day, month(Date) AS month, dayofyear(Date) AS dayofyear,
           quarter(Date) AS quarter, week(Date) AS iso_week, dayname(Date) AS day_name, monthname(Date) AS month_name,
           strftime(Date, '%Y-%m-%d') AS date_text, CAST(isodow(Date) >= 6 AS INTEGER) AS is_weekend,
           CAST(day(Date) = 1 AS INTEGER) AS is_month_start, CAST(Date = last_day(Date) AS INTEGER) AS is_month_end,
           CASE WHEN month(Date) IN (12, 1, 2) THEN 'Winter' WHEN month(Date) IN (3, 4, 5) THEN 'Spring' WHEN month(Date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
           CASE WHEN month(Date) IN (1, 2) THEN 'Winter' WHEN month(Date) IN (3, 4, 5) THEN 'Spring' WHEN month(Date) IN (6, 7, 8) THEN 'Summer'
                WHEN month(Date) IN (9, 10, 11) THEN 'Autumn' END AS season_binned,
           sin(2 * pi() * (isodow(Date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(Date) - 1) / 7) AS dow_cos,
           sin(2 * pi() * month(Date) / 12) AS month_sin, cos(2 * pi() * month(Date) / 12) AS month_cos,
           sin(2 * pi() * dayofyear(Date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(Date) / 365) AS doy_cos FROM d
)
SELECT CAST("Date" AS DATE) AS "Date",
       CAST("weekday" AS INTEGER) AS "weekday",
       CAST("day" AS INTEGER) AS "day",
       CAST("month" AS INTEGER) AS "month",
       CAST("dayofyear" AS INTEGER) AS "dayofyear",
       CAST("quarter" AS INTEGER) AS "quarter",
       CAST("iso_week" AS INTEGER) AS "iso_week",
       CAST("day_name" AS VARCHAR) AS "day_name",
       CAST("month_name" AS VARCHAR) AS "month_name",
       CAST("date_text" AS VARCHAR) AS "date_text",
       CAST("is_weekend" AS INTEGER) AS "is_weekend",
       CAST("is_month_start" AS INTEGER) AS "is_month_start",
       CAST("is_month_end" AS INTEGER) AS "is_month_end",
       CAST("season" AS VARCHAR) AS "season",
       CAST("season_binned" AS VARCHAR) AS "season_binned",
       CAST("dow_sin" AS DOUBLE) AS "dow_sin",
       CAST("dow_cos" AS DOUBLE) AS "dow_cos",
       CAST("month_sin" AS DOUBLE) AS "month_sin",
       CAST("month_cos" AS DOUBLE) AS "month_cos",
       CAST("doy_sin" AS DOUBLE) AS "doy_sin",
       CAST("doy_cos" AS DOUBLE) AS "doy_cos"
FROM result
