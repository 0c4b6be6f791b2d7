-- 150 m are less than 0.002 degrees of latitude anywhere.
-- uses: silver_gps
WITH near AS (
    SELECT seq, stop_id, 12742000 * asin(sqrt(least(1, sin(radians(stops.lat - bus.lat) / 2) ^ 2
           + cos(radians(stops.lat)) * cos(radians(bus.lat))
               * sin(radians(stops.lon - bus.lon) / 2) ^ 2))) AS distance_m
    FROM silver_gps AS bus JOIN stops ON stops.lat BETWEEN bus.lat - 0.002 AND bus.lat + 0.002
    WHERE modal = 'onibus' AND abs(stops.lat) <= 90 AND abs(stops.lon) <= 180 AND distance_m <= 150
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_m, stop_id) = 1
)
SELECT seq, vehicle_id, line_id, stop_id, distance_m FROM silver_gps LEFT JOIN near USING (seq)
