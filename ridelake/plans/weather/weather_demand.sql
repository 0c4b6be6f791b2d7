-- uses: stg_weather, boardings, hour_periods
WITH demand AS (
    SELECT date_trunc('hour', boarded_at) AS hour_start, modal, count(*) AS n FROM boardings GROUP BY ALL
), hours AS (
    SELECT modal, periodo, precip_mm, is_rain, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(['metro', 'onibus', 'bicicleta']) AS modal FROM stg_weather)
    LEFT JOIN demand USING (hour_start, modal)
    JOIN hour_periods ON hour_of_day = hour(hour_start)
)
SELECT modal, periodo, count(*) FILTER (is_rain) AS rain_hours, count(*) FILTER (NOT is_rain) AS dry_hours,
       avg(n) FILTER (is_rain) AS mean_rain, avg(n) FILTER (NOT is_rain) AS mean_dry,
       mean_rain / nullif(mean_dry, 0) AS rain_ratio,
       CASE WHEN count(DISTINCT n) > 1 AND count(DISTINCT precip_mm) > 1 THEN corr(precip_mm, n) END AS correlation
FROM hours
GROUP BY modal, periodo
