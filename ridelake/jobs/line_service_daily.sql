-- uses: trips_upsert, timetable_slots, otp_trend
WITH delays AS (
    SELECT trip_date AS data, line_id AS linha, passengers, departure_ts,
           (epoch_us(departure_ts) - epoch_us(departure_ts::date)) / 6e7 - (
               SELECT max(slot) FROM timetable_slots AS plan
               WHERE plan.line_id = trips_upsert.line_id AND weekday = dayofweek(departure_ts)
                 AND slot <= hour(departure_ts) * 60 + minute(departure_ts)
           ) AS delay,
           nullif(epoch_us(departure_ts) - lag(epoch_us(departure_ts))
               OVER (PARTITION BY line_id, trip_date ORDER BY departure_ts), 0) / 6e7 AS gap
    FROM trips_upsert
    WHERE line_id IS NOT NULL
), sold AS (
    SELECT data, linha, count(*) AS viagens, sum(passengers)::bigint AS passageiros, avg(delay) AS atraso_medio_min,
           100 * count(*) FILTER (delay <= 5) / count(*) AS otp_pct, avg(gap) AS headway_medio_min
    FROM delays
    GROUP BY ALL
)
SELECT data, linha, coalesce(viagens, 0) AS viagens, coalesce(passageiros, 0) AS passageiros, atraso_medio_min,
       sold.otp_pct, headway_medio_min, coalesce(leituras, 0) AS leituras, otp_trend.otp_pct AS otp_gps_pct
FROM sold FULL JOIN otp_trend USING (data, linha)
