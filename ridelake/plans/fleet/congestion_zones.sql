-- uses: silver_gps
WITH RECURSIVE cells AS (
    SELECT [floor(lat * 500)::int, floor(lon * 500)::int] AS cell, count(*) AS readings,
           count(*) FILTER (speed_kmh < 20) AS slow_readings
    FROM silver_gps
    WHERE speed_kmh > 0 AND speed_kmh <= 120
    GROUP BY ALL
    HAVING readings >= 3 AND slow_readings > readings / 2
), labels(cell, first_cell) USING KEY (cell) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT known.cell, min(labels.first_cell)
    FROM labels JOIN recurring.labels AS known
      ON abs(known.cell[1] - labels.cell[1]) <= 1 AND abs(known.cell[2] - labels.cell[2]) <= 1
    WHERE labels.first_cell < known.first_cell
    GROUP BY known.cell
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, readings, slow_readings, first_cell[1] AS zone_lat,
       first_cell[2] AS zone_lon, count(*) OVER (PARTITION BY first_cell) AS zone_cells
FROM cells JOIN labels USING (cell)
