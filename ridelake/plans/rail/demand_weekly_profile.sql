-- uses: demand_hourly
WITH weekdays AS (SELECT dia_da_semana, count(DISTINCT data) AS dias FROM demand_hourly GROUP BY ALL),
stations AS (SELECT estacao, sum(entradas) AS total FROM demand_hourly GROUP BY ALL)
SELECT estacao, dia_da_semana, hora_do_dia, dias, sum(mart.entradas)::bigint AS entradas,
       sum(mart.entradas) / dias AS media_entradas, max(mart.entradas) AS pico_entradas,
       100 * sum(mart.entradas) / nullif(total, 0) AS participacao_pct
FROM demand_hourly AS mart JOIN weekdays USING (dia_da_semana) JOIN stations USING (estacao)
GROUP BY estacao, dia_da_semana, hora_do_dia, dias, total
