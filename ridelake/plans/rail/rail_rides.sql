-- Entries whose card's very next tap is an exit within two hours.
-- uses: silver_taps
SELECT card_hash, timestamp AS entered, station_id AS origin, lead(station_id) OVER card AS destination,
       (lead(epoch_us(timestamp)) OVER card - epoch_us(timestamp)) / 6e7 AS ride_minutes
FROM silver_taps
WINDOW card AS (PARTITION BY card_hash ORDER BY timestamp, seq)
QUALIFY direction = 'ENTRY' AND lead(direction) OVER card = 'EXIT' AND ride_minutes <= 120
