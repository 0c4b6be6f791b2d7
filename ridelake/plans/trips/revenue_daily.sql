-- uses: stg_taps
SELECT event_date::date AS data, 'metro' AS modal, card_type, count(*) AS pagamentos, sum(fare_paid) AS receita
FROM stg_taps WHERE fare_paid IS NOT NULL GROUP BY ALL
UNION ALL
SELECT trip_date, modal, NULL, count(*), sum(fare_paid)
FROM trips WHERE modal != 'metro' AND fare_paid >= 0 GROUP BY trip_date, modal
