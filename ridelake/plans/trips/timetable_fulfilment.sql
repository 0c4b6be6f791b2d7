-- uses: timetable_slots, vehicle_runs, schedule_delay
WITH planned AS (
    SELECT DISTINCT line_id, day::date AS data, day + to_minutes(slot) AS due
    FROM generate_series(DATE '2025-12-14', DATE '2026-01-31', INTERVAL 1 DAY) AS days(day)
    JOIN timetable_slots ON weekday = dayofweek(day)
    WHERE line_id IS NOT NULL
), driven AS (
    SELECT DISTINCT planned.line_id, due, true AS by_gps
    FROM vehicle_runs ASOF JOIN planned ON planned.line_id = vehicle_runs.line_id AND start_ts >= due
    WHERE data = start_ts::date
), sold AS (
    SELECT DISTINCT line_id, scheduled_ts AS due, true AS by_tickets FROM schedule_delay
), slots AS (
    SELECT *, coalesce(by_gps, by_tickets) AS seen,
           count(seen) OVER (PARTITION BY line_id, data ORDER BY due) AS seen_so_far
    FROM planned LEFT JOIN driven USING (line_id, due) LEFT JOIN sold USING (line_id, due)
), streaks AS (
    SELECT *, count(*) FILTER (seen IS NULL) OVER (PARTITION BY line_id, data, seen_so_far) AS missed FROM slots
)
SELECT line_id, data, count(*) AS planned, count(by_gps) AS seen_by_gps, count(by_tickets) AS seen_by_tickets,
       count(seen) AS served, 100 * count(seen) / count(*) AS fulfilment_pct, max(missed) AS longest_missed
FROM streaks
GROUP BY ALL
