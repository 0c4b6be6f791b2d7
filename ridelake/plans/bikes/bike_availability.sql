-- uses: silver_bikes
WITH latest AS (
    SELECT station_id, status, date_trunc('hour', timestamp) AS hour_start
    FROM silver_bikes
    QUALIFY row_number() OVER (PARTITION BY bike_id, hour_start ORDER BY timestamp DESC, seq DESC) = 1
)
SELECT station_id, hour_start, count(*) AS bikes, count(*) FILTER (status = 'available') AS available,
       available - avg(available) OVER (PARTITION BY station_id) AS rebalancing_score
FROM latest
WHERE station_id IS NOT NULL
GROUP BY station_id, hour_start
