-- The 96 half-hours after each area's last reading.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH l AS (SELECT area, max(DateTime) AS last FROM halfhourly_load GROUP BY area),
    a AS (SELECT l.area, min(h.Acorn) AS Acorn, l.last FROM l JOIN halfhourly_load h ON h.area = l.area AND h.DateTime = l.last
          GROUP BY l.area, l.last)
    SELECT area, Acorn, CAST(i AS INTEGER) AS i, last + i * INTERVAL 30 MINUTE AS DateTime FROM a, range(1, 97) r(i)
)
SELECT CAST("area" AS VARCHAR) AS "area",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("i" AS INTEGER) AS "i",
       CAST("DateTime" AS TIMESTAMP) AS "DateTime"
FROM result
