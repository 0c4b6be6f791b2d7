-- uses: silver_bikes
WITH steps AS (
    SELECT bike_id, battery_pct AS charge, lead(battery_pct) OVER bike AS next_charge,
           (lead(epoch_us(timestamp)) OVER bike - epoch_us(timestamp)) / 3.6e9 AS step_hours
    FROM silver_bikes
    WINDOW bike AS (PARTITION BY bike_id ORDER BY timestamp, seq)
    QUALIFY status = 'in_use' AND step_hours <= 1 AND 0 <= next_charge AND next_charge <= charge AND charge <= 100
)
SELECT bike_id, sum(step_hours) AS hours_ridden, sum(charge - next_charge)::bigint AS points_lost,
       count(*) FILTER (charge > 10 AND next_charge <= 10) AS ran_low,
       points_lost / nullif(hours_ridden, 0) AS points_per_hour
FROM steps
GROUP BY bike_id
