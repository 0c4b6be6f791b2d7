-- uses: bike_verdicts
SELECT seq, bike_id, station_id, status, lat, lon, battery_pct, lock_status, instant AS timestamp,
       'bronze/bikes_iot' AS _source, instant::date AS data
FROM bike_verdicts
WHERE reason IS NULL
