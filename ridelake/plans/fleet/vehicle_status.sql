SELECT vehicles.*, count(trip_id) AS viagens, max(trip_date) AS ultima_viagem,
       CASE WHEN max(trip_date) >= DATE '2026-01-25' THEN 'ativo' WHEN count(trip_id) > 0 THEN 'inativo'
            ELSE 'sem_viagens' END AS status
FROM vehicles LEFT JOIN trips ON trips.vehicle_id = vehicles.vehicle_id AND trip_date <= DATE '2026-01-31'
GROUP BY ALL
