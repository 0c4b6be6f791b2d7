-- The fate of every record of the three feeds.
-- uses: gps_verdicts, tap_verdicts, bike_verdicts
SELECT 'gps_onibus' AS source, seq, landed_at, timestamp, instant, first_seq, reason FROM gps_verdicts
UNION ALL SELECT 'catracas', seq, landed_at, timestamp, instant, first_seq, reason FROM tap_verdicts
UNION ALL SELECT 'bikes_iot', seq, landed_at, timestamp, instant, first_seq, reason FROM bike_verdicts
