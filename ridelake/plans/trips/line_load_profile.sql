-- uses: hour_periods
WITH placed AS (
    SELECT line_id, stop_ids, periodo, passengers,
           list_position(stop_ids, origin_stop_id) AS boards, list_position(stop_ids, dest_stop_id) AS alights
    FROM trips JOIN routes USING (line_id) JOIN hour_periods ON hour_of_day = hour(departure_ts)
    WHERE origin_stop_id != dest_stop_id AND boards > 0 AND alights > 0
), covered AS (
    SELECT *, unnest(range(least(boards, alights), greatest(boards, alights)))::int AS segment FROM placed
)
SELECT line_id, if(boards < alights, 'IDA', 'VOLTA') AS direction, segment, periodo,
       stop_ids[if(boards < alights, segment, segment + 1)] AS from_stop_id,
       stop_ids[if(boards < alights, segment + 1, segment)] AS to_stop_id,
       count(*) AS trips, coalesce(sum(passengers), 0)::bigint AS passengers
FROM covered
GROUP BY ALL
