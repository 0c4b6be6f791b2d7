-- uses: silver_taps
WITH entries AS (
    SELECT *, lead(station_id) OVER card AS next_station,
           lead(direction) OVER card = 'ENTRY' AND lead(timestamp) OVER card <= timestamp + INTERVAL 5 MINUTE AS suspect
    FROM silver_taps
    WINDOW card AS (PARTITION BY card_hash ORDER BY timestamp, seq)
    QUALIFY direction = 'ENTRY'
)
SELECT data, station_id, card_type, count(*) AS entries,
       count(*) FILTER (suspect AND next_station = station_id) AS passbacks,
       count(*) FILTER (suspect AND next_station != station_id) AS distant_reentries,
       count(DISTINCT card_hash) FILTER (suspect) AS suspect_cards
FROM entries
GROUP BY ALL
