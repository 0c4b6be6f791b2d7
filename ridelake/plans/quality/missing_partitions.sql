WITH expected AS (
    SELECT source, hours,
           unnest(range(TIMESTAMP '2025-12-14', TIMESTAMP '2026-02-01', to_hours(hours))) AS partition_start
    FROM (VALUES ('gps_onibus', 1), ('clima', 1), ('catracas', 24), ('bikes_iot', 24)) AS sources(source, hours)
), received(source, partition_start) AS (
    SELECT 'gps_onibus', date_trunc('hour', landed_at) FROM gps_readings
    UNION SELECT 'clima', date_trunc('hour', landed_at) FROM weather
    UNION SELECT 'catracas', date_trunc('day', landed_at) FROM gate_taps
    UNION SELECT 'bikes_iot', date_trunc('day', landed_at) FROM bike_readings
)
SELECT source, partition_start,
       source || strftime(partition_start, '/ano=%Y/mes=%m/dia=%d')
              || if(hours = 1, strftime(partition_start, '/hora=%H'), '') AS folder
FROM expected ANTI JOIN received USING (source, partition_start)
