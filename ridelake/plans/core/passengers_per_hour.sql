-- uses: stg_taps
SELECT station_id, event_date, hour(event_ts) AS hora_do_dia, direction, card_type, count(*) AS total_eventos,
       sum(fare_paid) AS receita_total, avg(fare_paid) AS ticket_medio,
       count(DISTINCT card_hash) AS passageiros_unicos
FROM stg_taps
GROUP BY ALL
