-- uses: document_elements
WITH fields AS (
    SELECT *, unnest(json_keys(element)) AS field, lower(unnest(json_type(element, '$.*'))) AS kind
    FROM document_elements
    WHERE source IN ('gps_onibus', 'catracas') AND json_type(element) = 'OBJECT'
)
SELECT source, field,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS files, min(landed_at) AS first_landed_at,
       field IN ('direction', 'timestamp', 'schema_version') OR if(
           source = 'catracas',
           field IN ('event_id', 'gate_id', 'station_id', 'card_type', 'card_hash', 'fare_paid'),
           field IN ('vehicle_id', 'line_id', 'lat', 'lon', 'speed_kmh', 'occupancy_pct', 'engine_on', 'door_open',
               'status')
       ) AS known_field
FROM fields
GROUP BY ALL
