-- uses: silver_gps
SELECT vehicle_id, line_id, direction, lat, lon, speed_kmh, try_cast(occupancy_pct AS int) AS occupancy_pct,
       is_outlier, status, timestamp AS event_ts, data::timestamp AS event_date, tipo AS vehicle_type,
       try_cast(capacidade AS int) AS vehicle_capacity, _source
FROM silver_gps
