-- uses: gps_verdicts
SELECT seq, vehicle_id, line_id, direction, lat, lon, speed_kmh, occupancy_pct, engine_on, door_open, status,
       instant AS timestamp, schema_version, speed_kmh > 120 AS is_outlier, tipo, capacidade,
       'bronze/gps_onibus' AS _source, instant::date AS data
FROM gps_verdicts LEFT JOIN vehicles USING (vehicle_id)
WHERE reason IS NULL
