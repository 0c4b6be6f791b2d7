-- The data tests of the staging views and marts.
SELECT model, unnest(names) AS column_name, check_name, allowed
FROM (VALUES
    ('stg_gps_onibus', ['vehicle_id', 'line_id', 'lat', 'lon', 'speed_kmh', 'status', 'is_outlier'], 'not_null', NULL),
    ('stg_gps_onibus', ['status'], 'accepted_values', ['on_route', 'at_stop', 'delayed', 'out_of_service']),
    ('stg_gps_onibus', ['direction'], 'accepted_values', ['IDA', 'VOLTA']),
    ('stg_catracas', ['event_id', 'station_id', 'direction', 'card_hash', 'card_type'], 'not_null', NULL),
    ('stg_catracas', ['direction'], 'accepted_values', ['ENTRY', 'EXIT']),
    ('stg_catracas', ['card_type'], 'accepted_values', ['SINGLE', 'MONTHLY', 'STUDENT', 'SENIOR']),
    ('stg_catracas', ['event_id'], 'unique', NULL),
    ('kpi_operacional_diario', ['linha', 'data', 'otp_pct', 'veiculos_ativos'], 'not_null', NULL),
    ('kpi_operacional_diario', ['classificacao_otp'], 'accepted_values', ['BOM', 'REGULAR', 'CRITICO']),
    ('agg_demanda_por_hora', ['estacao', 'hora_do_dia', 'total_validacoes'], 'not_null', NULL),
    ('agg_demanda_por_hora', ['periodo'], 'accepted_values', ['pico_manha', 'fora_pico', 'pico_tarde', 'noturno'])
) AS declared(model, names, check_name, allowed)
