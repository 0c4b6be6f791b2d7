-- uses: vehicle_day_stats
SELECT event_date AS data, line_id AS linha, vehicle_type AS tipo_veiculo, count(*) AS veiculos_ativos,
       round(avg(bus.velocidade_media_kmh) + 1e-9 * sign(avg(bus.velocidade_media_kmh)), 1) AS velocidade_media_kmh,
       round(avg(bus.ocupacao_media_pct) + 1e-9 * sign(avg(bus.ocupacao_media_pct)), 1) AS ocupacao_media_pct,
       max(ocupacao_maxima_pct) AS ocupacao_pico_pct,
       sum(leituras_gps)::bigint AS total_leituras,
       0::bigint AS total_outliers,
       round(100 * sum(leituras_em_operacao) / total_leituras + 1e-9, 2) AS otp_pct,
       CASE WHEN otp_pct >= 90 THEN 'BOM' WHEN otp_pct >= 75 THEN 'REGULAR' ELSE 'CRITICO' END AS classificacao_otp
FROM vehicle_day_stats AS bus
GROUP BY event_date, line_id, vehicle_type
