-- uses: silver_taps
SELECT event_id, gate_id, station_id, direction, card_type, card_hash,
       try_cast(fare_paid::varchar AS decimal(6, 2)) AS fare_paid,
       timestamp AS event_ts, data::timestamp AS event_date, _source
FROM silver_taps
