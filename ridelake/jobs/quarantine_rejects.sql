-- uses: feed_verdicts
SELECT source, seq, reason, CASE WHEN reason = 'duplicate' THEN first_seq END AS first_seq, timestamp AS raw_timestamp
FROM feed_verdicts
WHERE reason IS NOT NULL AND source != 'bikes_iot'
