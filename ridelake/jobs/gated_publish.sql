-- uses: model_cells, declared_checks
WITH outcomes AS (
    SELECT model, row_day, count(*) AS model_rows,
           CASE check_name WHEN 'not_null' THEN count(cell) < count(*)
                           WHEN 'unique' THEN count(DISTINCT cell) < count(cell)
                           ELSE bool_or(NOT list_contains(allowed, cell)) END AS failed
    FROM declared_checks JOIN model_cells USING (model, column_name)
    GROUP BY model, row_day, column_name, check_name
), releases AS (
    SELECT *, CASE model WHEN 'stg_gps_onibus' THEN 'kpi_operacional_diario'
                         WHEN 'stg_catracas' THEN 'agg_demanda_por_hora' ELSE model END AS mart
    FROM outcomes
)
SELECT mart, row_day AS data, count(*) FILTER (failed) AS failed_checks, failed_checks = 0 AS published,
       max(if(model = mart, model_rows, 0)) AS candidate_rows, if(published, candidate_rows, 0) AS published_rows
FROM releases
GROUP BY mart, row_day
