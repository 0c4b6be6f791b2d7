-- uses: silver_gps
SELECT vehicle_id, data, hour(timestamp)::int AS hora, favg(lat) AS lat_media, favg(lon) AS lon_media,
       count(*) AS leituras
FROM silver_gps
GROUP BY ALL
