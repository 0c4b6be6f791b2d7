WITH everything AS (
    SELECT 'trips' AS table_name, * FROM trips
    UNION ALL BY NAME SELECT 'trip_changes' AS table_name, * FROM trip_changes
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::varchar FROM everything)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
), rules AS (
    SELECT unnest(names) AS column_name, check_name, longest
    FROM (VALUES
        (['trip_id', 'modal', 'trip_date'], 'not_null', NULL),
        (['trip_id'], 'unique', NULL),
        (['modal'], 'accepted_values', NULL),
        (['trip_id'], 'max_length', 36),
        (['card_hash'], 'max_length', 64),
        (['modal', 'line_id', 'origin_stop_id', 'dest_stop_id', 'vehicle_id'], 'max_length', 20)
    ) AS declared(names, check_name, longest)
)
SELECT table_name, column_name, check_name,
       coalesce(sum(CASE check_name WHEN 'not_null' THEN if(cell IS NULL, n, 0)
                                    WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::int
                                    WHEN 'max_length' THEN if(length(cell) > longest, n, 0)
                                    ELSE (cell NOT IN ('onibus', 'metro', 'bicicleta'))::int END),
                                        0)::bigint AS failures,
       failures = 0 AS passed
FROM (SELECT unnest(['trips', 'trip_changes']) AS table_name, * FROM rules)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, check_name
