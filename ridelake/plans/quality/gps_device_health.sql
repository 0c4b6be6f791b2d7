-- uses: gps_verdicts
SELECT vehicle_id, count(*) AS lidas, count(*) FILTER (reason = 'null_required') AS rejeitadas_nulos,
       count(*) FILTER (reason = 'duplicate') AS rejeitadas_dedup,
       count(*) FILTER (starts_with(reason, 'bad_')) AS rejeitadas_outras,
       count(*) FILTER (seq = first_seq AND speed_kmh > 120) AS outliers, lidas - count(reason) AS escritas,
       count(*) FILTER (reason IS NULL AND lat = 0 AND lon = 0) AS no_fix,
       count(*) FILTER (reason IS NULL AND (occupancy_pct < 0 OR occupancy_pct > 100)) AS bad_occupancy,
       count(*) FILTER (reason IS NULL AND abs(landed_at::date - instant::date) > 365) AS wrong_clock
FROM gps_verdicts
GROUP BY vehicle_id
