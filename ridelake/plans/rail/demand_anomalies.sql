-- uses: demand_hourly
WITH centred AS (
    SELECT estacao, data, hora_do_dia, entradas, median(entradas) OVER (PARTITION BY estacao, hora_do_dia) AS baseline
    FROM demand_hourly
)
SELECT *, median(abs(entradas - baseline)) OVER (PARTITION BY estacao, hora_do_dia) AS spread,
       (entradas - baseline) / greatest(spread, 1) AS score, score > 5 AS is_anomaly
FROM centred
