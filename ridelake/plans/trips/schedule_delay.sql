-- uses: timetable_slots
WITH matched AS (
    SELECT trip_id, line_id, departure_ts, departure_ts::date + to_minutes((
        SELECT max(slot) FROM timetable_slots AS plan
        WHERE plan.line_id = trips.line_id AND weekday = dayofweek(departure_ts)
          AND slot <= hour(departure_ts) * 60 + minute(departure_ts)
    )) AS scheduled_ts
    FROM trips
)
SELECT *, (epoch_us(departure_ts) - epoch_us(scheduled_ts)) / 6e7 AS delay_minutes FROM matched
