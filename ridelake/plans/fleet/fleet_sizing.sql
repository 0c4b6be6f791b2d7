-- uses: silver_gps
WITH buses AS (
    SELECT line_id, date_trunc('hour', timestamp) AS hour_start, vehicle_id, capacidade,
           max(occupancy_pct)::hugeint AS fullest
    FROM silver_gps
    WHERE NOT is_outlier AND occupancy_pct BETWEEN 0 AND 100 AND capacidade > 0 AND status IS DISTINCT
    FROM 'out_of_service'
    GROUP BY ALL
)
SELECT line_id, hour_start, count(*) AS vehicles, sum(capacidade)::bigint AS capacity,
       sum(fullest * capacidade) / 100 AS peak_load, sum(fullest * capacidade) / capacity AS load_pct,
       greatest((count(*) * sum(fullest * capacidade) - 1) // (sum(capacidade) * 80) + 1, 1)::bigint
           AS vehicles_needed,
       count(*) - vehicles_needed AS surplus
FROM buses
GROUP BY line_id, hour_start
