-- uses: stg_taps, hour_periods
SELECT station_id AS estacao, event_date AS data, hour_of_day AS hora_do_dia, dayofweek(event_date) AS dia_da_semana,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(event_date) + 1] AS nome_dia,
       count(*) AS total_validacoes,
       count(*) FILTER (direction = 'ENTRY') AS entradas,
       count(*) FILTER (direction = 'EXIT') AS saidas,
       sum(fare_paid) AS receita_total,
       count(DISTINCT (direction, card_type, card_hash)) AS passageiros_unicos,
       periodo
FROM stg_taps JOIN hour_periods ON hour_of_day = hour(event_ts)
GROUP BY ALL
