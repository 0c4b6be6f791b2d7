SELECT trip_id, trips.modal, trip_date, line_id, line_name,
       origin.stop_name AS origin_name, origin.lat AS origin_lat, origin.lon AS origin_lon,
       dest.stop_name AS dest_name, dest.lat AS dest_lat, dest.lon AS dest_lon,
       vehicle_id, tipo AS vehicle_type, capacidade AS vehicle_capacity, line_id = linha_principal AS on_main_line,
       fare_paid
FROM trips
LEFT JOIN routes USING (line_id)
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN stops AS origin ON origin.stop_id = origin_stop_id
LEFT JOIN stops AS dest ON dest.stop_id = dest_stop_id
