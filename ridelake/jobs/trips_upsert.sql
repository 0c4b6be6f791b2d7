WITH winners AS (
    SELECT * EXCLUDE (extracted_at)
    FROM trip_changes
    WHERE trip_id IS NOT NULL AND trip_date IS NOT NULL AND modal IN ('onibus', 'metro', 'bicicleta')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY change_id DESC) = 1
)
SELECT *, 'kept' AS action FROM trips ANTI JOIN winners USING (trip_id)
UNION ALL BY NAME
SELECT *, if(trip_id IN (SELECT trip_id FROM trips), 'updated', 'inserted') AS action FROM winners
