-- uses: stg_weather, schedule_delay
SELECT line_id, count(*) FILTER (is_rain) AS rain_trips, count(*) FILTER (NOT is_rain) AS dry_trips,
       avg(delay_minutes) FILTER (is_rain) AS rain_delay_min, avg(delay_minutes) FILTER (NOT is_rain) AS dry_delay_min,
       100 * count(*) FILTER (is_rain AND delay_minutes <= 5) / nullif(rain_trips, 0) AS rain_otp_pct,
       100 * count(*) FILTER (NOT is_rain AND delay_minutes <= 5) / nullif(dry_trips, 0) AS dry_otp_pct,
       CASE WHEN count(DISTINCT delay_minutes) > 1 AND count(DISTINCT precip_mm) > 1
            THEN corr(precip_mm, delay_minutes) END AS correlation
FROM schedule_delay JOIN stg_weather ON hour_start = date_trunc('hour', departure_ts)
WHERE delay_minutes IS NOT NULL
GROUP BY line_id
