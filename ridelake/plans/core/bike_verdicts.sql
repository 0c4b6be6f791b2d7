-- Every bike reading with its instant and the first cleaning rule that it fails.
-- uses: instants
WITH flagged AS (
    SELECT *, coalesce(bike_id || status || timestamp IS NOT NULL
                       AND NOT isnan(lat) AND NOT isnan(lon), false) AS complete
    FROM bike_readings LEFT JOIN instants ON sent = timestamp
)
SELECT *, min(seq) FILTER (complete) OVER (PARTITION BY bike_id, timestamp) AS first_seq,
       CASE WHEN NOT complete THEN 'null_required'
            WHEN seq > first_seq THEN 'duplicate'
            WHEN instant IS NULL THEN 'bad_timestamp'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_coordinates' END AS reason
FROM flagged
