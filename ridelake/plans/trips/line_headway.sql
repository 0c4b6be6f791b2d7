WITH gaps AS (
    SELECT line_id, trip_date, (epoch_us(departure_ts)
           - lag(epoch_us(departure_ts)) OVER (PARTITION BY line_id, trip_date ORDER BY departure_ts)) / 6e7 AS gap
    FROM (SELECT DISTINCT line_id, trip_date, departure_ts FROM trips)
    WHERE line_id IS NOT NULL AND departure_ts IS NOT NULL
)
SELECT line_id, trip_date, count(*) AS departures, avg(gap) AS mean_headway_min, median(gap) AS median_headway_min,
       max(gap) AS max_headway_min
FROM gaps
GROUP BY ALL
