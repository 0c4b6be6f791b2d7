-- The UTC instant of every valid timestamp text that a source sent.
WITH texts AS (
    SELECT timestamp AS sent FROM gps_readings
    UNION SELECT timestamp FROM gate_taps
    UNION SELECT timestamp FROM bike_readings
    UNION SELECT timestamp FROM weather
), parts AS (
    SELECT sent, regexp_extract(
        sent,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM texts
    WHERE NOT starts_with(sent, '0000')
)
SELECT sent,
       try_cast(part.clock[:26] AS timestamp) - to_minutes(
           if(part.sign = '-', -1, 1) * coalesce(try_cast(part.hours AS int) * 60 + try_cast(part.minutes AS int), 0)
       ) AS instant
FROM parts
