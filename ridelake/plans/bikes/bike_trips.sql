-- uses: silver_bikes
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY timestamp, seq) AS place FROM silver_bikes
), stretches AS (
    SELECT bike_id, min(place) AS opens, count(*) AS readings
    FROM (SELECT *, place - row_number() OVER (PARTITION BY bike_id ORDER BY place) AS stretch
          FROM placed WHERE status = 'in_use')
    GROUP BY bike_id, stretch
)
SELECT stretches.bike_id, opening.seq AS start_seq, opening.timestamp AS start_ts, closing.timestamp AS end_ts,
       opening.station_id AS origin_station_id, closing.station_id AS dest_station_id,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 6e7 AS duration_min, readings
FROM stretches
JOIN placed AS opening ON opening.bike_id = stretches.bike_id AND opening.place = opens
LEFT JOIN placed AS closing ON closing.bike_id = stretches.bike_id AND closing.place = opens + readings
