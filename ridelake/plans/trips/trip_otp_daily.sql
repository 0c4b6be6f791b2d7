-- uses: schedule_delay
SELECT trip_date, trips.line_id, modal, count(*) AS total_viagens, sum(passengers)::bigint AS total_passageiros,
       avg(delay_minutes) AS atraso_medio_min, 100 * count(*) FILTER (delay_minutes <= 5) / count(*) AS otp_pct
FROM trips JOIN schedule_delay USING (trip_id)
GROUP BY ALL
