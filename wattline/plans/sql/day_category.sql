-- Holiday, Weekend or Weekday for every date of the daily history.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH dates AS (SELECT DISTINCT Date FROM daily_load),
    names AS (SELECT holiday_date, min(Type) AS holiday_name FROM bank_holidays GROUP BY holiday_date)
    SELECT Date, CASE WHEN holiday_name IS NOT NULL THEN 'Holiday' WHEN isodow(Date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS category,
           holiday_name
    FROM dates LEFT JOIN names ON dates.Date = names.holiday_date
)
SELECT CAST("Date" AS DATE) AS "Date",
       CAST("category" AS VARCHAR) AS "category",
       CAST("holiday_name" AS VARCHAR) AS "holiday_name"
FROM result
