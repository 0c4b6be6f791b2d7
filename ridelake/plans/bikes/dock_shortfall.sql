-- uses: bike_availability
WITH sized AS (
    SELECT *, nullif((SELECT count(*) FROM bike_docks WHERE station_id = bike_availability.station_id), 0) AS docks
    FROM bike_availability
)
SELECT station_id, docks, count(*) AS hours, if(docks > 0, count(*) FILTER (bikes >= docks), NULL) AS hours_full,
       max(bikes) AS peak_bikes, if(docks > 0, greatest(max(bikes) - docks, 0), NULL) AS docks_short, station_name
FROM sized LEFT JOIN bike_stations USING (station_id)
GROUP BY station_id, docks, station_name
