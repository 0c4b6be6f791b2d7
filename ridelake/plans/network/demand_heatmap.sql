-- uses: boardings, dim_stops
SELECT floor(lat * 100)::int AS cell_lat, floor(lon * 100)::int AS cell_lon, hour(boarded_at)::int AS hora,
       count(*) AS boardings, count(*) FILTER (boardings.modal = 'metro') AS rail_boardings,
       count(DISTINCT boardings.stop_id) AS stops
FROM boardings LEFT JOIN dim_stops ON dim_stops.stop_id = boardings.stop_id AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
