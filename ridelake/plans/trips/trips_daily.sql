SELECT trip_date, line_id, modal, origin_stop_id, count(*) AS viagens,
       coalesce(sum(passengers), 0)::bigint AS passageiros,
       avg(duration_min) FILTER (duration_min > 0) AS duracao_media_min
FROM trips
GROUP BY ALL
