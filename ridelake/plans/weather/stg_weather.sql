-- uses: instants
SELECT date_trunc('hour', instant) AS hour_start, precip_mm, precip_mm > 0 AS is_rain, seq
FROM weather JOIN instants ON sent = timestamp
WHERE instant IS NOT NULL AND precip_mm >= 0 AND NOT isnan(precip_mm)
QUALIFY seq = min(seq) OVER (PARTITION BY hour_start)
