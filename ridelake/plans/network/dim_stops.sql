-- uses: silver_taps, silver_bikes
WITH docks AS (
    SELECT station_id AS stop_id, 'bicicleta' AS modal, favg(lat) AS lat, favg(lon) AS lon
    FROM silver_bikes GROUP BY ALL
), gates AS (
    SELECT DISTINCT station_id AS stop_id, 'metro' AS modal FROM silver_taps
), served AS (
    SELECT stop_id, min(modal) AS modal
    FROM (SELECT unnest([origin_stop_id, dest_stop_id]) AS stop_id, modal FROM trips)
    GROUP BY stop_id
), register AS (
    SELECT *, true AS listed, NOT isnan(lat) AND NOT isnan(lon) AS located FROM stops
)
SELECT stop_id, stop_name, coalesce(register.modal, docks.modal, gates.modal, served.modal) AS modal,
       if(located, register.lat, docks.lat) AS lat, if(located, register.lon, docks.lon) AS lon,
       listed IS NOT NULL AS registered
FROM register FULL JOIN docks USING (stop_id) FULL JOIN gates USING (stop_id) FULL JOIN served USING (stop_id)
WHERE stop_id IS NOT NULL
