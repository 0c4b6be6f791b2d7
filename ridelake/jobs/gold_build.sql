-- uses: stg_gps, stg_taps, passengers_per_hour, kpi_daily, demand_hourly
WITH models(model, materialization) AS (
    VALUES ('stg_gps_onibus', 'view'), ('stg_catracas', 'view'), ('int_passageiros_por_hora', 'view'),
           ('kpi_operacional_diario', 'table'), ('agg_demanda_por_hora', 'table')
), contents(model, events, midnight) AS (
    SELECT 'stg_gps_onibus', 1, event_date FROM stg_gps
    UNION ALL SELECT 'stg_catracas', 1, event_date FROM stg_taps
    UNION ALL SELECT 'int_passageiros_por_hora', total_eventos, event_date FROM passengers_per_hour
    UNION ALL SELECT 'kpi_operacional_diario', total_leituras, data FROM kpi_daily
    UNION ALL SELECT 'agg_demanda_por_hora', total_validacoes, data FROM demand_hourly
)
SELECT model, materialization, count(events) AS row_count, coalesce(sum(events), 0)::bigint AS events,
       min(midnight)::date AS first_day, max(midnight)::date AS last_day
FROM models LEFT JOIN contents USING (model)
GROUP BY model, materialization
