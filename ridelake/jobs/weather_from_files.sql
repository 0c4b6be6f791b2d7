-- uses: instants
SELECT date_trunc('hour', instant) AS hour_start, precip_mm, precip_mm > 0 AS is_rain, seq,
       strftime(landed_at, 'clima/ano=%Y/mes=%m/dia=%d/hora=%H') AS folder,
       count(*) OVER (PARTITION BY hour_start) AS answers
FROM weather JOIN instants ON sent = timestamp
WHERE instant IS NOT NULL AND precip_mm >= 0 AND isfinite(precip_mm)
QUALIFY seq = min(seq) OVER (PARTITION BY hour_start)
