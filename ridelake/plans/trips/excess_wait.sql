-- uses: timetable_slots
WITH gaps AS (
    SELECT line_id, trip_date, (epoch_us(departure_ts)
           - lag(epoch_us(departure_ts)) OVER (PARTITION BY line_id, trip_date ORDER BY departure_ts)) / 6e7 AS gap
    FROM (SELECT DISTINCT line_id, trip_date, departure_ts FROM trips)
    WHERE line_id IS NOT NULL AND departure_ts IS NOT NULL
), actual AS (
    SELECT line_id, trip_date, count(*) AS departures, count(*) FILTER (gap <= 2) AS bunched,
           sum(gap * gap / 2) / sum(gap) AS mean_wait_min
    FROM gaps
    GROUP BY ALL
), planned AS (
    SELECT line_id, weekday, sum(gap * gap / 2) / sum(gap) AS planned_wait_min
    FROM (SELECT *, slot - lag(slot) OVER (PARTITION BY line_id, weekday ORDER BY slot) AS gap FROM timetable_slots)
    GROUP BY ALL
)
SELECT actual.*, planned_wait_min, mean_wait_min - planned_wait_min AS excess_wait_min
FROM actual LEFT JOIN planned ON planned.line_id = actual.line_id AND weekday = dayofweek(trip_date)
