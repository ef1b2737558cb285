-- Energy and completeness of each area and day in the two load feeds.
WITH d AS (
    SELECT area, Date, CASE WHEN isnan(Conso_kWh) THEN NULL ELSE Conso_kWh END AS kwh, nb_pts
    FROM (SELECT *, row_number() OVER (PARTITION BY area, Date ORDER BY received_at DESC) AS rn FROM daily_load)
    WHERE rn = 1),
h AS (
    SELECT area, Date, sum(CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END) AS kwh,
           count(CASE WHEN isnan(Conso_moy) THEN NULL ELSE Conso_moy END) AS points, true AS present
    FROM (SELECT *, row_number() OVER (PARTITION BY area, DateTime ORDER BY received_at DESC) AS rn FROM halfhourly_load)
    WHERE rn = 1 GROUP BY area, Date),
dd AS (SELECT *, true AS present FROM d)
SELECT coalesce(dd.area, h.area) AS area, CAST(coalesce(dd.Date, h.Date) AS DATE) AS "Date",
       CASE WHEN h.present IS NULL THEN 'daily' WHEN dd.present IS NULL THEN 'halfhourly' ELSE 'both' END AS source,
       dd.kwh AS daily_kwh, h.kwh AS halfhourly_kwh, dd.kwh - h.kwh AS diff_kwh,
       CAST(dd.nb_pts AS BIGINT) AS daily_points, CAST(h.points AS BIGINT) AS halfhourly_points,
       CAST(dd.nb_pts - h.points AS BIGINT) AS diff_points
FROM dd FULL JOIN h ON dd.area IS NOT DISTINCT FROM h.area AND dd.Date IS NOT DISTINCT FROM h.Date
