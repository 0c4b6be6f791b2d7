-- uses: stg_gps, stg_taps, kpi_daily, demand_hourly
WITH counts AS (
    SELECT 'stg_gps_onibus' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_gps
    UNION ALL BY NAME SELECT 'stg_catracas' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_taps
    UNION ALL BY NAME SELECT 'kpi_operacional_diario' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM kpi_daily
    UNION ALL BY NAME SELECT 'agg_demanda_por_hora' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM demand_hourly
)
SELECT model, column_name, row_count, filled, 100 * filled / nullif(row_count, 0) AS completeness_pct,
       coalesce(completeness_pct > 99, false) AS meets_target
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
