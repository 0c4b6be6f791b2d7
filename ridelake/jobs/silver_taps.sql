-- uses: tap_verdicts
SELECT seq, event_id, gate_id, station_id, direction, card_type, card_hash, fare_paid, instant AS timestamp,
       schema_version, 'bronze/catracas' AS _source, instant::date AS data
FROM tap_verdicts
WHERE reason IS NULL
