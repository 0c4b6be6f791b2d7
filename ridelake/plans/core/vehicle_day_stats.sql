-- uses: stg_gps
SELECT event_date, line_id, vehicle_id, vehicle_type, vehicle_capacity,
       avg(speed_kmh) FILTER (NOT is_outlier) AS velocidade_media_kmh,
       avg(occupancy_pct) FILTER (NOT is_outlier) AS ocupacao_media_pct,
       max(occupancy_pct) FILTER (NOT is_outlier) AS ocupacao_maxima_pct,
       count(*) FILTER (NOT is_outlier) AS leituras_gps,
       count(*) FILTER (NOT is_outlier AND speed_kmh > 10 AND status != 'out_of_service') AS leituras_em_operacao,
       count(*) FILTER (is_outlier) AS outliers_excluded
FROM stg_gps
GROUP BY ALL
HAVING leituras_gps > 0
