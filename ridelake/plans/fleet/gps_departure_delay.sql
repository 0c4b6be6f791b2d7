-- uses: vehicle_runs, timetable_slots
WITH delays AS (
    SELECT line_id, start_ts::date AS data, (epoch_us(start_ts) - epoch_us(start_ts::date) - 60000000 * (
        SELECT max(slot)::bigint FROM timetable_slots AS plan
        WHERE plan.line_id = vehicle_runs.line_id AND weekday = dayofweek(start_ts)
          AND slot <= hour(start_ts) * 60 + minute(start_ts)
    )) / 6e7 AS delay
    FROM vehicle_runs
)
SELECT line_id, data, count(*) AS runs, count(delay) AS matched, avg(delay) AS mean_delay_min,
       max(delay) AS max_delay_min, 100 * count(*) FILTER (delay <= 5) / nullif(count(delay), 0) AS on_time_pct
FROM delays
GROUP BY ALL
