-- Each line's distinct departure minutes per weekday.
SELECT DISTINCT * FROM (SELECT line_id, weekday, unnest(departures) AS slot FROM timetable)
WHERE slot BETWEEN 0 AND 1439
