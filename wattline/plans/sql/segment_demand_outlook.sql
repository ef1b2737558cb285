-- Expected consumption of each segment on each future day, per stored model.
-- Columns cast to the job's types and order.
WITH result AS (
    WITH areas AS (
        SELECT area, Acorn, nb_clients FROM daily_load
        QUALIFY row_number() OVER (PARTITION BY area ORDER BY Date DESC, received_at DESC) = 1),
    days AS (SELECT DISTINCT model, Acorn, Date FROM forecasts WHERE Date > (SELECT max(Date) FROM daily_load)),
    summed AS (
        SELECT f.model, f.Acorn, f.Date, f.area, f.Conso_kWh_predict * a.nb_clients AS kwh
        FROM forecasts f JOIN areas a USING (area) WHERE f.Conso_kWh_predict IS NOT NULL AND NOT isnan(f.Conso_kWh_predict))
    SELECT d.model, d.Acorn, d.Date,
           (SELECT sum(kwh) FROM summed s WHERE s.model = d.model AND s.Acorn = d.Acorn AND s.Date = d.Date) AS demand_kwh,
           (SELECT count(*) FROM summed s WHERE s.model = d.model AND s.Acorn = d.Acorn AND s.Date = d.Date) AS n_areas,
           (SELECT count(*) FROM areas a WHERE a.Acorn = d.Acorn AND NOT EXISTS (
                SELECT 1 FROM summed s WHERE s.model = d.model AND s.Acorn = d.Acorn AND s.Date = d.Date AND s.area = a.area)) AS n_missing
    FROM days d
)
SELECT CAST("model" AS VARCHAR) AS "model",
       CAST("Acorn" AS VARCHAR) AS "Acorn",
       CAST("Date" AS DATE) AS "Date",
       CAST("demand_kwh" AS DOUBLE) AS "demand_kwh",
       CAST("n_areas" AS BIGINT) AS "n_areas",
       CAST("n_missing" AS BIGINT) AS "n_missing"
FROM result
