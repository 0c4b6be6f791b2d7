-- uses: feed_verdicts
SELECT source, instant::date AS data, count(*) AS records,
       median((epoch_us(landed_at) - epoch_us(instant)) / 1e6) AS median_lag_s,
       max((epoch_us(landed_at) - epoch_us(instant)) / 1e6) AS max_lag_s,
       count(*) FILTER (landed_at >= instant::date + INTERVAL 27 HOURS) AS missed_run
FROM feed_verdicts
WHERE reason IS NULL
GROUP BY ALL
