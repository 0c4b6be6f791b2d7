-- Every value of the staging views and marts, as text, with the date of its row.
-- uses: stg_gps, stg_taps, kpi_daily, demand_hourly
SELECT 'stg_gps_onibus' AS model, *
FROM (SELECT event_date::date AS row_day, COLUMNS(*)::varchar FROM stg_gps)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_day))))
UNION ALL SELECT 'stg_catracas', *
FROM (SELECT event_date::date AS row_day, COLUMNS(*)::varchar FROM stg_taps)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_day))))
UNION ALL SELECT 'kpi_operacional_diario', *
FROM (SELECT data::date AS row_day, COLUMNS(*)::varchar FROM kpi_daily)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_day))))
UNION ALL SELECT 'agg_demanda_por_hora', *
FROM (SELECT data::date AS row_day, COLUMNS(*)::varchar FROM demand_hourly)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_day))))
