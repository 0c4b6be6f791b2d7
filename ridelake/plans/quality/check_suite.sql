-- uses: model_cells, declared_checks
WITH counted AS (SELECT model, column_name, cell, count(*) AS n FROM model_cells GROUP BY ALL)
SELECT model, column_name, check_name,
       coalesce(sum(CASE check_name WHEN 'not_null' THEN if(cell IS NULL, n, 0)
                                    WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::int
                                    ELSE (NOT list_contains(allowed, cell))::int END), 0)::bigint AS failures,
       failures = 0 AS passed
FROM declared_checks LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, check_name
