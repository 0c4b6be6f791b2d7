-- Every tap with its instant and the first cleaning rule that it fails.
-- uses: instants
WITH flagged AS (
    SELECT *, event_id || station_id || direction || card_hash || timestamp IS NOT NULL AS complete
    FROM gate_taps LEFT JOIN instants ON sent = timestamp
)
SELECT *, min(seq) FILTER (complete) OVER (PARTITION BY event_id) AS first_seq,
       CASE WHEN NOT complete THEN 'null_required'
            WHEN seq > first_seq THEN 'duplicate'
            WHEN instant IS NULL THEN 'bad_timestamp'
            WHEN direction NOT IN ('ENTRY', 'EXIT') THEN 'bad_direction'
            WHEN fare_paid IS NULL OR isnan(fare_paid) OR fare_paid < 0 THEN 'bad_fare' END AS reason
FROM flagged
