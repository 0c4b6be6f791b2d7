-- uses: stg_taps
WITH entries AS (
    SELECT *, CASE card_type WHEN 'SINGLE' THEN 5.50 WHEN 'MONTHLY' THEN 0 WHEN 'STUDENT' THEN 2.75
                             WHEN 'SENIOR' THEN 0 END AS due
    FROM stg_taps
    WHERE direction = 'ENTRY'
)
SELECT event_date::date AS data, station_id, gate_id, count(*) AS entries,
       count(*) FILTER (fare_paid IS NULL OR due IS NULL) AS unverifiable,
       count(*) FILTER (fare_paid < due) AS undercharged, count(*) FILTER (fare_paid > due) AS overcharged,
       sum(if(fare_paid < due, due - fare_paid, 0)) AS shortfall,
       sum(if(fare_paid > due, fare_paid - due, 0)) AS overpaid
FROM entries
GROUP BY ALL
