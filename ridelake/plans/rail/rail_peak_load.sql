-- uses: rail_rides
WITH spans AS (
    SELECT epoch_us(entered) AS since, epoch_us(entered) + (ride_minutes * 6e7)::bigint AS until FROM rail_rides
), seconds AS (
    SELECT make_timestamp(tick * 1000000) AS moment, count(*) AS inside
    FROM (SELECT unnest(range(floor(since / 1e6)::bigint, floor(until / 1e6)::bigint)) AS tick FROM spans)
    GROUP BY ALL
)
SELECT date_trunc('hour', moment) AS hour_start, max(inside) AS peak_riders,
       first(moment ORDER BY inside DESC, moment) AS peak_at, sum(inside) / 3600 AS mean_riders
FROM seconds
GROUP BY ALL
