SELECT event_id, count(*) AS records, count(DISTINCT (station_id, direction, card_hash, timestamp)) AS taps,
       count(DISTINCT card_hash) AS cards, count(DISTINCT station_id) AS stations, min(seq) AS first_seq
FROM gate_taps
WHERE event_id || station_id || direction || card_hash || timestamp IS NOT NULL
GROUP BY event_id
HAVING taps > 1
