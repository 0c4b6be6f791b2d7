WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(trip_date)), 1, 1), make_date(year(max(trip_date)), 12, 31),
                                  INTERVAL 1 DAY))::date AS data
    FROM trips
)
SELECT data, year(data)::int AS ano, month(data)::int AS mes, day(data)::int AS dia,
       dayofweek(data)::int AS dia_da_semana,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dia_da_semana + 1] AS nome_dia,
       mes * 100 + dia IN (101, 501, 1225) AS feriado, dia_da_semana BETWEEN 1 AND 5 AND NOT feriado AS pico
FROM days
