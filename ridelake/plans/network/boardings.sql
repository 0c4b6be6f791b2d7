-- Rail entries and the trips of the other modes.
-- uses: silver_taps
SELECT card_hash, 'metro' AS modal, station_id AS stop_id, timestamp AS boarded_at
FROM silver_taps WHERE direction = 'ENTRY'
UNION ALL
SELECT card_hash, modal, origin_stop_id, departure_ts FROM trips WHERE modal != 'metro' AND departure_ts IS NOT NULL
