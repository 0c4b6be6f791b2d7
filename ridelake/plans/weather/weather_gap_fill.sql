-- uses: stg_weather
WITH hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM stg_weather
)
SELECT hours.hour_start, precip_mm, seen.hour_start AS observed_hour,
       date_diff('hour', seen.hour_start, hours.hour_start) AS age_hours, age_hours > 0 AS is_fallback
FROM hours ASOF JOIN stg_weather AS seen ON hours.hour_start >= seen.hour_start
