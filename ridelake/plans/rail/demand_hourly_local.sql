-- uses: stg_taps, hour_periods
SELECT station_id AS estacao, (event_ts - INTERVAL 3 HOURS)::date AS data, hour_of_day AS hora_do_dia, periodo,
       count(*) AS total_validacoes, count(DISTINCT card_hash) AS cartoes_unicos,
       coalesce(sum(fare_paid) FILTER (direction = 'ENTRY'), 0) AS receita_entradas
FROM stg_taps JOIN hour_periods ON hour_of_day = hour(event_ts - INTERVAL 3 HOURS)
GROUP BY ALL
