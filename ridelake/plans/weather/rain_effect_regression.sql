-- The normal equations, solved by Cramer's rule.
-- uses: stg_weather
WITH rides AS (
    SELECT line_id, duration_min::double AS y, precip_mm AS x,
           (hour(departure_ts) IN (6, 7, 8, 9, 17, 18, 19, 20))::double AS p
    FROM trips JOIN stg_weather ON hour_start = date_trunc('hour', departure_ts)
    WHERE modal = 'onibus' AND line_id IS NOT NULL AND duration_min BETWEEN 1 AND 240
), fits AS (
    SELECT line_id, count(*) AS trips,
           nullif(greatest(var_pop(x) * var_pop(p) - covar_pop(x, p) ^ 2, 1e-13), 1e-13) AS determinant,
           (covar_pop(x, y) * var_pop(p) - covar_pop(p, y) * covar_pop(x, p)) / determinant AS b,
           (covar_pop(p, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, p)) / determinant AS c,
           avg(y) - b * avg(x) - c * avg(p) AS a
    FROM rides
    GROUP BY line_id
    HAVING trips >= 10
), judged AS (
    SELECT line_id, trips, a, b, c, sqrt(avg((y - a - b * x - c * p) ^ 2)) AS e
    FROM fits JOIN rides USING (line_id)
    GROUP BY ALL
)
SELECT line_id, trips, if(abs(a) <= 1e-9, 0, a) AS intercept, if(abs(b) <= 1e-9, 0, b) AS minutes_per_mm,
       if(abs(c) <= 1e-9, 0, c) AS peak_minutes, if(e <= 1e-9, 0, e) AS rmse
FROM judged
