WITH RECURSIVE links AS (
    SELECT origin_stop_id AS origin, dest_stop_id AS dest, count(*) AS rides, quantile_disc(duration_min, 0.5) AS cost
    FROM trips
    WHERE modal = 'onibus' AND duration_min > 0 AND origin_stop_id != dest_stop_id
      AND origin_stop_id IN (SELECT stop_id FROM stops) AND dest_stop_id IN (SELECT stop_id FROM stops)
    GROUP BY ALL
), paths(stop_id, source_stop_id, best) USING KEY (stop_id) AS (
    (SELECT origin, origin, [0, 0]::bigint[] FROM links GROUP BY origin ORDER BY sum(rides) DESC, origin LIMIT 1)
    UNION ALL
    SELECT dest, paths.source_stop_id, min([paths.best[1] + cost, paths.best[2] + 1]) AS offer
    FROM paths JOIN links ON origin = paths.stop_id LEFT JOIN recurring.paths AS known ON known.stop_id = dest
    GROUP BY dest, paths.source_stop_id, known.best
    HAVING known.best IS NULL OR offer < known.best
)
SELECT stop_id, source_stop_id, best[1] AS minutes, best[2]::int AS legs FROM paths
