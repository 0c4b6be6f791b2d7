-- uses: silver_gps, silver_taps
WITH children(relation, id, known) AS (
    SELECT 'gps.vehicle_id', vehicle_id, vehicle_id IN (SELECT vehicle_id FROM vehicles) FROM silver_gps
    UNION ALL SELECT 'gps.line_id', line_id, line_id IN (SELECT line_id FROM routes) FROM silver_gps
    UNION ALL SELECT 'taps.station_id', station_id, station_id IN (SELECT stop_id FROM stops) FROM silver_taps
    UNION ALL SELECT 'trips.line_id', line_id, line_id IN (SELECT line_id FROM routes) FROM trips
    UNION ALL SELECT 'trips.origin_stop_id', origin_stop_id, origin_stop_id IN (SELECT stop_id FROM stops) FROM trips
    UNION ALL SELECT 'trips.dest_stop_id', dest_stop_id, dest_stop_id IN (SELECT stop_id FROM stops) FROM trips
    UNION ALL SELECT 'routes.stop_ids', id, id IN (SELECT stop_id FROM stops)
    FROM (SELECT unnest(stop_ids) AS id FROM routes)
    UNION ALL SELECT unnest(['gps.vehicle_id', 'gps.line_id', 'taps.station_id', 'trips.line_id',
                             'trips.origin_stop_id', 'trips.dest_stop_id', 'routes.stop_ids']), NULL, NULL
)
SELECT relation, count(id) AS checked, count(id) FILTER (NOT known) AS orphans,
       count(DISTINCT id) FILTER (NOT known) AS orphan_values, min(id) FILTER (NOT known) AS first_orphan,
       orphans = 0 AS passed
FROM children
GROUP BY relation
