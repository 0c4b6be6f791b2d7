-- uses: gps_verdicts
SELECT vehicle_id, instant AS timestamp, seq, line_id, line_name, lat, lon, speed_kmh,
       speed_kmh > 120 AS is_outlier, capacidade
FROM gps_verdicts LEFT JOIN vehicles USING (vehicle_id) LEFT JOIN routes USING (line_id)
WHERE complete AND instant IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND speed_kmh >= 0
QUALIFY seq = min(seq) OVER (PARTITION BY vehicle_id, instant)
