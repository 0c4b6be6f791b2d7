-- uses: silver_gps
WITH steps AS (
    SELECT *, row_number() OVER bus AS place,
           coalesce(line_id = lag(line_id) OVER bus AND direction = lag(direction) OVER bus
                    AND timestamp <= lag(timestamp) OVER bus + INTERVAL 5 MINUTES, false) AS continues,
           12742 * asin(sqrt(least(1, sin(radians(lat - lag(lat) OVER bus) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER bus))
                   * sin(radians(lon - lag(lon) OVER bus) / 2) ^ 2))) AS km
    FROM silver_gps
    WHERE direction IN ('IDA', 'VOLTA')
    WINDOW bus AS (PARTITION BY vehicle_id ORDER BY timestamp, seq)
), numbered AS (
    SELECT *, sum((NOT continues)::int) OVER (PARTITION BY vehicle_id ORDER BY place) AS run FROM steps
)
SELECT vehicle_id, arg_min(seq, place) AS start_seq, line_id, direction, min(timestamp) AS start_ts,
       max(timestamp) AS end_ts, count(*) AS readings, sum(if(continues AND km <= 10, km, 0)) AS distance_km
FROM numbered
GROUP BY vehicle_id, run, line_id, direction
