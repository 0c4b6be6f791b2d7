-- uses: rail_rides, hour_periods
SELECT origin, destination, periodo, count(*) AS rides, count(DISTINCT card_hash) AS cards,
       avg(ride_minutes) AS mean_minutes, median(ride_minutes) AS median_minutes
FROM rail_rides JOIN hour_periods ON hour_of_day = hour(entered)
GROUP BY ALL
